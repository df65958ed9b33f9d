WITH timed AS (
    SELECT DISTINCT poll_id, sensor_id,
           CASE WHEN polled_epoch BETWEEN 0 AND 2147483647
                THEN floor(polled_epoch)::BIGINT * 1000000 + round((polled_epoch - floor(polled_epoch)) * 1e6)::BIGINT
           END AS epoch_micros
    FROM status_polls
)
SELECT sensor_id, make_timestamptz(min(epoch_micros)) AS first_polled_at,
       make_timestamptz(max(epoch_micros)) AS last_polled_at, max(epoch_micros) - min(epoch_micros) AS waited_micros
FROM timed
GROUP BY sensor_id
