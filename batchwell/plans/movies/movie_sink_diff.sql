WITH source AS (
    SELECT id AS movie_id, imdb_id, title, count(*) AS n FROM movies_source GROUP BY ALL
), sink AS (
    SELECT movie_id, imdb_id, title, count(*) AS n FROM movies_sink GROUP BY ALL
)
SELECT coalesce(a.movie_id, b.movie_id) AS movie_id, coalesce(a.imdb_id, b.imdb_id) AS imdb_id,
       coalesce(a.title, b.title) AS title, coalesce(a.n, 0) AS source_copies, coalesce(b.n, 0) AS sink_copies,
       CASE WHEN b.n IS NULL THEN 'missing' WHEN a.n IS NULL THEN 'unexpected' ELSE 'count_differs' END AS verdict
FROM source a
FULL JOIN sink b
  ON a.movie_id IS NOT DISTINCT FROM b.movie_id
 AND a.imdb_id IS NOT DISTINCT FROM b.imdb_id
 AND a.title IS NOT DISTINCT FROM b.title
WHERE a.n IS DISTINCT FROM b.n
