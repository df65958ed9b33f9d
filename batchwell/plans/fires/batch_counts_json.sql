WITH indexed AS (
    SELECT *, row_number() OVER (ORDER BY fod_id) - 1 AS row_index FROM wildfires
), partials AS (
    SELECT row_index // 5000 AS batch_id, fire_year, count(fire_year) AS n FROM indexed GROUP BY ALL
)
SELECT batch_id,
       '{' || coalesce(string_agg('"' || fire_year || '":' || n, ',' ORDER BY fire_year), '') || '}' AS counts_json,
       count(fire_year)::INT AS years, sum(n)::BIGINT AS fires
FROM partials
GROUP BY batch_id
