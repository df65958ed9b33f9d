WITH series AS (
    SELECT * FROM rating_history
    WHERE id IS NOT NULL AND logical_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, imdb_id, logical_date
        ORDER BY num_ratings DESC NULLS LAST, avg_rating DESC NULLS LAST, movie_title NULLS LAST
    ) = 1
), islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY id, imdb_id ORDER BY logical_date)
           - row_number() OVER (PARTITION BY id, imdb_id, movie_title, avg_rating, num_ratings ORDER BY logical_date)
           AS island
    FROM series
)
SELECT id, imdb_id, min(logical_date) AS valid_from,
       lead(min(logical_date)) OVER (PARTITION BY id, imdb_id ORDER BY min(logical_date)) AS valid_to,
       movie_title, avg_rating, num_ratings, count(*) AS snapshots
FROM islands
GROUP BY id, imdb_id, movie_title, avg_rating, num_ratings, island
