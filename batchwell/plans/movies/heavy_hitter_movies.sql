SELECT movie_id, count(*) AS est_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM ratings
WHERE movie_id IS NOT NULL
GROUP BY movie_id
QUALIFY est_rows * 500 >= total_rows
