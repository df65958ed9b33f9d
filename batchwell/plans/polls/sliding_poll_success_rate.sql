WITH spread AS (
    SELECT *, to_timestamp((floor(polled_epoch)::BIGINT // 300 + unnest(range(1, 13))) * 300) AS tick
    FROM (SELECT DISTINCT * FROM status_polls WHERE polled_epoch BETWEEN 0 AND 2147483647)
)
SELECT tick, count(*) AS polls, count(DISTINCT sensor_id) AS sensors,
       count(*) FILTER (http_status BETWEEN 200 AND 208) AS successes, successes / polls AS success_rate
FROM spread
GROUP BY tick
