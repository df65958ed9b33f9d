SELECT movie_id AS id, imdb_id, title AS movie_title, avg(rating)::FLOAT AS avg_rating, count(rating) AS num_ratings
FROM movies_sink LEFT JOIN ratings USING (movie_id)
GROUP BY ALL
