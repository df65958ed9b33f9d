WITH repeated AS (
    SELECT movie_id, imdb_id, title, count(*) AS copies FROM movies_sink GROUP BY ALL HAVING count(*) > 1
)
SELECT movie_id, imdb_id, title, copies, count(rating) AS true_ratings, copies * count(rating) AS reported_ratings,
       (copies - 1) * count(rating) AS excess_ratings, avg(rating) AS avg_rating
FROM repeated LEFT JOIN ratings USING (movie_id)
GROUP BY movie_id, imdb_id, title, copies
