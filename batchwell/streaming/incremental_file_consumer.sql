WITH measured AS (
    SELECT *, put_id = max(put_id) OVER (PARTITION BY dataset, feed, object_key) AS is_current,
           len([line FOR line IN regexp_split_to_array(csv_text, '\r?\n')[2:] IF line <> '']) AS lines
    FROM landed_files
)
SELECT dataset, feed, count(*) AS uploads, count(DISTINCT object_key) AS objects,
       (sum(lines) FILTER (is_current))::BIGINT AS records,
       min(logical_date) AS interval_start, max(logical_date) + INTERVAL 1 HOUR AS interval_end
FROM measured
GROUP BY dataset, feed
