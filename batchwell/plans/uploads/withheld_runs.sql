WITH missing AS (
    SELECT dataset, feed, logical_date, batch_count, unnest(range(batch_count)) AS batch_no FROM landed_files
    EXCEPT
    SELECT dataset, feed, logical_date, batch_count, batch_no FROM landed_files
), stretches AS (
    SELECT *,
           batch_no - row_number() OVER (PARTITION BY dataset, feed, logical_date, batch_count ORDER BY batch_no)
           AS stretch
    FROM missing
)
SELECT dataset, feed, logical_date, batch_count, min(batch_no) AS first_missing, max(batch_no) AS last_missing
FROM stretches
GROUP BY dataset, feed, logical_date, batch_count, stretch
