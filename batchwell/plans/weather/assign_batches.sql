WITH indexed AS (
    SELECT *, row_number() OVER (ORDER BY city_id) - 1 AS row_index FROM world_cities
)
SELECT city_id, row_index // 5 AS batch_id, (row_index % 5)::INT AS slot,
       (count(*) OVER (PARTITION BY row_index // 5))::INT AS batch_size, lat, lng AS lon
FROM indexed
