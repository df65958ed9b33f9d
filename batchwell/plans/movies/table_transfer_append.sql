SELECT imdb_id, movie_id, title, count(*) AS copies
FROM (SELECT imdb_id, movie_id, title FROM movies_sink UNION ALL SELECT imdb_id, id, title FROM movies_source)
GROUP BY ALL
