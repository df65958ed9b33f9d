WITH triggered AS (
    SELECT *, hour(timezone('UTC', fetched_at))::INT AS trigger_hour,
           fetched_at - to_hours(if(trigger_hour BETWEEN 12 AND 17, trigger_hour - 12, 1)) AS interval_start
    FROM weather_responses
)
SELECT response_id, trigger_hour, interval_start, interval_start + INTERVAL 1 HOUR AS interval_end,
       timezone('UTC', interval_start)::DATE AS start_date,
       greatest(logical_date, to_timestamp(floor(epoch(interval_start) / 3600) * 3600)) AS resume_at
FROM triggered
