WITH indexed AS (
    SELECT *, row_number() OVER (ORDER BY fod_id) - 1 AS row_index FROM wildfires
)
SELECT fod_id, row_index // 1000 AS batch_id, fire_year, count(*) OVER (PARTITION BY row_index // 1000) AS batch_rows,
       nullif(count(fire_year) OVER (PARTITION BY row_index // 1000, fire_year), 0) AS year_fires
FROM indexed
