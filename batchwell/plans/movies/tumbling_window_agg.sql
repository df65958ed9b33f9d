SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS row_count, count(rating) AS num_ratings, avg(rating) AS avg_rating
FROM (SELECT *, to_timestamp(floor(epoch(rated_at) / 300) * 300) AS window_start FROM ratings)
WHERE rated_at IS NOT NULL
GROUP BY window_start
