SELECT movie_id, count(rating) AS num_ratings, avg(rating) AS avg_rating,
       max(rated_at) FILTER (rating IS NOT NULL) AS last_rated_at
FROM (SELECT DISTINCT id AS movie_id FROM movies_source WHERE id IS NOT NULL) LEFT JOIN ratings USING (movie_id)
GROUP BY movie_id
