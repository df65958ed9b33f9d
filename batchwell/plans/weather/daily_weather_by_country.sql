WITH answers AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM weather_responses
), readings AS (
    SELECT *, TRY_CAST((doc -> '$.main.temp')::VARCHAR AS DOUBLE) AS temp,
           TRY_CAST((doc -> '$.wind.speed')::VARCHAR AS DOUBLE) AS wind_speed
    FROM answers
    WHERE http_status < 400 AND doc IS NOT NULL
), observed AS (
    SELECT * FROM readings
    WHERE temp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY logical_date, lat, lng ORDER BY response_id) = 1
)
SELECT iso3, timezone('UTC', logical_date)::DATE AS run_date, count(*) AS observations,
       count(DISTINCT (lat, lng)) AS places, min(temp) AS min_temp, avg(temp) AS avg_temp, max(temp) AS max_temp,
       max(wind_speed) AS max_wind_speed
FROM observed JOIN (SELECT DISTINCT lat, lng, iso3 FROM world_cities) USING (lat, lng)
GROUP BY ALL
