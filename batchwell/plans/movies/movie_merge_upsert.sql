WITH wanted AS (
    SELECT id AS movie_id, imdb_id, min(title) AS title, count(*) AS n FROM movies_source GROUP BY id, imdb_id
), held AS (
    SELECT movie_id, imdb_id, min(title) AS title, count(*) AS n FROM movies_sink GROUP BY movie_id, imdb_id
)
SELECT coalesce(w.movie_id, h.movie_id) AS movie_id, coalesce(w.imdb_id, h.imdb_id) AS imdb_id, w.title,
       coalesce(h.n, 0) AS rows_before,
       CASE WHEN h.n IS NULL THEN 'insert'
            WHEN w.n IS NULL THEN 'delete'
            WHEN h.n = 1 AND h.title IS NOT DISTINCT FROM w.title THEN 'keep'
            ELSE 'update' END AS merge_action
FROM wanted w
FULL JOIN held h ON w.movie_id IS NOT DISTINCT FROM h.movie_id AND w.imdb_id IS NOT DISTINCT FROM h.imdb_id
