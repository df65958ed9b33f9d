WITH indexed AS (
    SELECT *, row_number() OVER (ORDER BY fod_id) - 1 AS row_index FROM wildfires
)
SELECT false AS is_total, fire_year, count(*) AS fires, count(DISTINCT row_index // 5000) AS pages
FROM indexed
WHERE fire_year IS NOT NULL
GROUP BY fire_year
UNION ALL
SELECT true, NULL, count(fire_year), count(DISTINCT row_index // 5000) FROM indexed
