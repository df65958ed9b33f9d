SELECT movie_id, count(*) AS row_count, count(rating) AS num_ratings,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings
WHERE NOT EXISTS (SELECT 1 FROM movies_source WHERE id = movie_id)
GROUP BY movie_id
