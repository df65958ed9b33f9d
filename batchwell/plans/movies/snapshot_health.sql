WITH dated AS (
    SELECT * FROM rating_history WHERE logical_date IS NOT NULL
), dates AS (
    SELECT logical_date, count(*) AS row_count, count(DISTINCT (id, imdb_id)) AS movies,
           count(*) - count(DISTINCT (id, imdb_id, movie_title, avg_rating, num_ratings)) AS repeated_rows,
           lag(logical_date) OVER (ORDER BY logical_date) AS date_before
    FROM dated
    GROUP BY logical_date
), counts AS (
    SELECT logical_date, id, imdb_id, max(num_ratings) AS n FROM dated GROUP BY ALL
), falling AS (
    SELECT later.logical_date, count(*) AS falling_movies
    FROM counts later
    JOIN dates ON dates.logical_date = later.logical_date
    JOIN counts earlier
      ON earlier.logical_date = date_before
     AND earlier.id IS NOT DISTINCT FROM later.id
     AND earlier.imdb_id IS NOT DISTINCT FROM later.imdb_id
    WHERE later.n < earlier.n
    GROUP BY ALL
), hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(logical_date)) + INTERVAL 1 HOUR, max(logical_date), INTERVAL 1 HOUR
    )) AS logical_date
    FROM dated
)
SELECT logical_date, coalesce(row_count, 0) AS row_count, coalesce(movies, 0) AS movies,
       coalesce(repeated_rows, 0) AS repeated_rows, coalesce(falling_movies, 0) AS falling_movies
FROM (SELECT logical_date FROM dates UNION SELECT logical_date FROM hours)
LEFT JOIN dates USING (logical_date)
LEFT JOIN falling USING (logical_date)
