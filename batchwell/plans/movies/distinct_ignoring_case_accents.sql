-- An ICU sort key lists the primary weights first and ends them with the byte 01.
SELECT movie_id, min(imdb_id) AS imdb_id, min(title) AS title, count(*) AS copies, count(DISTINCT title) AS spellings
FROM movies_sink
GROUP BY movie_id,
         regexp_extract(icu_sort_key(imdb_id, 'en'), '^((?:..)*?)01', 1),
         regexp_extract(icu_sort_key(title, 'en'), '^((?:..)*?)01', 1)
