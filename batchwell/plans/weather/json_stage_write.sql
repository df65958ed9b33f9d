WITH indexed AS (
    SELECT *, row_number() OVER (ORDER BY city_id) - 1 AS row_index FROM world_cities
)
SELECT row_index // 5000 AS batch_id, count(*) AS row_count, min(city_id) AS first_city_id, max(city_id) AS last_city_id
FROM indexed
GROUP BY batch_id
