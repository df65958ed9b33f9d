WITH days AS (
    SELECT timezone('UTC', rated_at)::DATE AS rating_date, movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating
    FROM ratings
    WHERE rating IS NOT NULL AND rated_at IS NOT NULL AND movie_id IN (SELECT id FROM movies_source)
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT rating_date,
       (row_number() OVER (PARTITION BY rating_date ORDER BY avg_rating DESC, num_ratings DESC, movie_id))::INT
           AS place,
       movie_id, num_ratings, avg_rating
FROM days
QUALIFY place <= 10
