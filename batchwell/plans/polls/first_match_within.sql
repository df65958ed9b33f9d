WITH in_time AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY polled_epoch, poll_id) AS place
    FROM (SELECT DISTINCT * FROM status_polls)
    QUALIFY polled_epoch - min(polled_epoch) OVER (PARTITION BY sensor_id) <= 600
), sensors AS (
    SELECT sensor_id, arg_min(poll_id, place) AS first_poll_id, count(*) AS all_polls FROM in_time GROUP BY sensor_id
), matches AS (
    SELECT DISTINCT ON (sensor_id) * FROM in_time WHERE http_status BETWEEN 200 AND 208 ORDER BY sensor_id, place
)
SELECT sensor_id, first_poll_id, if(poll_id IS NULL, 'timed_out', 'matched') AS outcome, poll_id AS match_poll_id,
       http_status, body AS payload
FROM sensors LEFT JOIN matches USING (sensor_id)
