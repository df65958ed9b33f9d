SELECT movie_id, imdb_id, min(title) AS title, count(*) AS copies FROM movies_sink GROUP BY movie_id, imdb_id
