SELECT imdb_id, id AS movie_id, title FROM movies_source
