WITH batches AS (
    SELECT dataset, feed, logical_date, batch_count, batch_no, min(landed_at) AS landed_at
    FROM landed_files
    WHERE batch_no >= 0 AND batch_no < batch_count
    GROUP BY ALL
)
SELECT dataset, feed, logical_date, batch_count, min(landed_at) AS started_at, max(landed_at) AS completed_at
FROM batches
GROUP BY dataset, feed, logical_date, batch_count
HAVING count(*) = batch_count
