WITH indexed AS (
    SELECT *, row_number() OVER (ORDER BY fod_id) - 1 AS row_index FROM wildfires
)
SELECT fire_year, count(*) AS fires, count(DISTINCT row_index // 5000) AS batches
FROM indexed
WHERE fire_year IS NOT NULL
GROUP BY fire_year
