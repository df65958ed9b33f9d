WITH indexed AS (
    SELECT *, row_number() OVER (ORDER BY fod_id) - 1 AS row_index FROM wildfires
)
SELECT '20240310T120000' AS run_key, row_index // 40000 AS batch_id, min(row_index) AS page_start,
       count(*) AS row_count, min(fod_id) AS first_fod_id, max(fod_id) AS last_fod_id
FROM indexed
GROUP BY batch_id
