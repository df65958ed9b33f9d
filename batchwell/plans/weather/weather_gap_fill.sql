WITH answers AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM weather_responses
), readings AS (
    SELECT *, TRY_CAST((doc -> '$.main.temp')::VARCHAR AS DOUBLE) AS temp,
           TRY_CAST((doc -> '$.wind.speed')::VARCHAR AS DOUBLE) AS wind_speed
    FROM answers
    WHERE http_status < 400 AND doc IS NOT NULL
), observed AS (
    SELECT response_id, lat, lng, temp, to_timestamp(floor(epoch(logical_date) / 3600) * 3600) AS seen_at
    FROM readings
    WHERE temp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seen_at, lat, lng ORDER BY response_id) = 1
), hours AS (
    SELECT lat, lng, unnest(generate_series(min(seen_at), max(seen_at), INTERVAL 1 HOUR)) AS run_hour
    FROM observed
    GROUP BY lat, lng
)
SELECT response_id, run_hour, h.lat, h.lng, temp, ((epoch(run_hour) - epoch(seen_at)) / 3600)::INT AS age_hours
FROM hours h ASOF JOIN observed o ON h.lat = o.lat AND h.lng = o.lng AND run_hour >= seen_at
