WITH days AS (
    SELECT movie_id, timezone('UTC', rated_at)::DATE AS rating_date, count(*) AS day_ratings, sum(rating) AS total
    FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
    GROUP BY ALL
)
SELECT movie_id, rating_date, day_ratings, (sum(day_ratings) OVER so_far)::BIGINT AS num_ratings,
       sum(total) OVER so_far / sum(day_ratings) OVER so_far AS avg_rating
FROM days
WINDOW so_far AS (PARTITION BY movie_id ORDER BY rating_date)
