WITH movies AS (
    SELECT DISTINCT ON (id) * FROM movies_source ORDER BY id, imdb_id NULLS LAST, title NULLS LAST
)
SELECT imdb_id, id AS movie_id, title, rating, rated_at FROM movies LEFT JOIN ratings r ON r.movie_id = id
