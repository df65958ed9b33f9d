SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS row_count,
       count(DISTINCT movie_id) AS movies, count(rating) AS num_ratings, avg(rating) AS avg_rating
FROM (SELECT *, to_timestamp(floor(epoch(rated_at) / 3600) * 3600) AS window_start FROM ratings)
WHERE hour(timezone('UTC', rated_at)) NOT BETWEEN 13 AND 16
GROUP BY window_start
