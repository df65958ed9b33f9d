SELECT id, imdb_id, title AS movie_title, avg(rating)::FLOAT AS avg_rating, count(rating) AS num_ratings,
       TIMESTAMPTZ '2024-03-10 12:00:00+00' AS logical_date
FROM movies_source LEFT JOIN ratings ON movie_id = id
GROUP BY id, imdb_id, title
