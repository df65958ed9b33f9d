WITH timed AS (
    SELECT DISTINCT poll_id, sensor_id,
           CASE WHEN polled_epoch BETWEEN 0 AND 2147483647
                THEN floor(polled_epoch)::BIGINT * 1000000 + round((polled_epoch - floor(polled_epoch)) * 1e6)::BIGINT
           END AS epoch_micros
    FROM status_polls
)
SELECT poll_id, make_timestamptz(epoch_micros) AS polled_at, epoch_micros,
       strftime(make_timestamp(epoch_micros), '%Y-%m-%dT%H:%M:%S+00:00') AS iso_text,
       strftime(make_timestamp(epoch_micros), '%Y%m%dT%H%M%S') AS compact_text,
       strftime(make_timestamp(epoch_micros), '%Y-%m-%d %H:%M:%S') AS plain_text
FROM timed
