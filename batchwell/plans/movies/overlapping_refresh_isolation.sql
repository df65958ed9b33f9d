WITH movies AS (
    SELECT id, imdb_id, min(title) AS movie_title FROM movies_source GROUP BY id, imdb_id
), snapshot AS (
    SELECT id, imdb_id, movie_title, avg(rating)::FLOAT AS avg_rating, count(rating) AS num_ratings
    FROM movies LEFT JOIN ratings ON movie_id = id
    GROUP BY id, imdb_id, movie_title
), runs AS (
    SELECT *, TIMESTAMPTZ '2024-03-10 10:00:00+00' + to_hours(unnest([0, 1, 2])) AS logical_date FROM snapshot
)
SELECT *, (SELECT count(*) FROM movies_source) AS movie_rows FROM runs
