SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, movie_id,
       count(*) AS row_count, count(rating) AS num_ratings, avg(rating) AS avg_rating
FROM (SELECT *, to_timestamp(floor(epoch(rated_at) / 3600) * 3600) AS window_start FROM ratings)
WHERE rated_at IS NOT NULL AND movie_id IS NOT NULL
GROUP BY window_start, movie_id
