SELECT tick, tick - INTERVAL 3 MINUTE AS window_start,
       count(*) AS row_count, count(rating) AS num_ratings, avg(rating) AS avg_rating
FROM (SELECT *, to_timestamp(floor(epoch(rated_at) / 300) * 300) + INTERVAL 5 MINUTE AS tick FROM ratings)
WHERE rated_at >= tick - INTERVAL 3 MINUTE
GROUP BY tick
