SELECT DISTINCT imdb_id, movie_id, title FROM movies_sink
