WITH indexed AS (
    SELECT *, row_number() OVER (ORDER BY fod_id) - 1 AS row_index FROM wildfires
)
SELECT row_index // 5000 AS batch_id, fire_year, count(*) AS fires FROM indexed WHERE fire_year IS NOT NULL GROUP BY ALL
