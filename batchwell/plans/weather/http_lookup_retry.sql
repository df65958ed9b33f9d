WITH tried AS (
    SELECT *, (row_number() OVER (PARTITION BY logical_date, lat, lng ORDER BY response_id))::INT AS attempts
    FROM weather_responses
    QUALIFY attempts <= 3
)
SELECT response_id, logical_date, lat, lng, attempts, http_status,
       CASE WHEN http_status < 400 THEN 'ok' WHEN http_status IS NULL THEN 'timeout' ELSE 'http_error' END AS outcome
FROM tried
WINDOW lookup AS (PARTITION BY logical_date, lat, lng)
QUALIFY attempts = coalesce(min(attempts) FILTER (http_status < 400) OVER lookup, max(attempts) OVER lookup)
