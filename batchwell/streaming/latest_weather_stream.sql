WITH answers AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM weather_responses
), readings AS (
    SELECT *, TRY_CAST((doc -> '$.main.temp')::VARCHAR AS DOUBLE) AS temp,
           TRY_CAST((doc -> '$.wind.speed')::VARCHAR AS DOUBLE) AS wind_speed
    FROM answers
    WHERE http_status < 400 AND doc IS NOT NULL
)
SELECT response_id, lat, lng, logical_date,
       CASE WHEN json_type(doc, '$.weather[0].main') = 'VARCHAR' THEN doc ->> '$.weather[0].main' END AS weather,
       temp, wind_speed
FROM readings
QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY logical_date DESC, response_id DESC) = 1
