WITH RECURSIVE links AS (
    SELECT DISTINCT a.id, b.id AS other FROM movies_source a JOIN movies_source b USING (imdb_id) WHERE a.id <> b.id
), reached(id, other) AS (
    SELECT id, id FROM movies_source WHERE id IS NOT NULL
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
), members AS (
    SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id
), totals AS (
    SELECT cluster_id, count(rating) AS cluster_ratings FROM members LEFT JOIN ratings ON movie_id = id GROUP BY ALL
)
SELECT id AS movie_id, cluster_id, cluster_size, cluster_ratings FROM members JOIN totals USING (cluster_id)
