WITH in_time AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY polled_epoch, poll_id) AS place
    FROM (SELECT DISTINCT * FROM status_polls)
    QUALIFY polled_epoch - min(polled_epoch) OVER (PARTITION BY sensor_id) <= 600
), sensors AS (
    SELECT sensor_id, arg_min(poll_id, place) AS first_poll_id, count(*) AS all_polls FROM in_time GROUP BY sensor_id
), matches AS (
    SELECT DISTINCT ON (sensor_id) * FROM in_time WHERE http_status BETWEEN 200 AND 208 ORDER BY sensor_id, place
)
SELECT sensor_id, poll_id IS NOT NULL AS succeeded, coalesce(place, all_polls) AS polls, poll_id,
       make_timestamptz(
           floor(polled_epoch)::BIGINT * 1000000 + round((polled_epoch - floor(polled_epoch)) * 1e6)::BIGINT
       ) AS matched_at,
       TRY_CAST(regexp_extract((doc -> '$.code')::VARCHAR, '^(-?\d+)(\.0+)?$', 1) AS INT) AS status_code,
       CASE WHEN json_type(doc, '$.description') = 'VARCHAR' THEN doc ->> '$.description' END AS description
FROM sensors LEFT JOIN (SELECT *, TRY_CAST(body AS JSON) AS doc FROM matches) USING (sensor_id)
