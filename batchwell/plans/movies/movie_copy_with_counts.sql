SELECT imdb_id, id AS movie_id, title, count(*) OVER () AS source_rows, count(*) OVER () AS sink_rows
FROM movies_source
