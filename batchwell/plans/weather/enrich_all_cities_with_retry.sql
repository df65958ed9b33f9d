WITH answers AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM weather_responses
), tried AS (
    SELECT *, (row_number() OVER (PARTITION BY lat, lng ORDER BY response_id))::INT AS attempts
    FROM answers
    WHERE logical_date = TIMESTAMPTZ '2024-03-10 12:00:00+00'
), first_success AS (
    SELECT DISTINCT ON (lat, lng) * FROM tried WHERE attempts <= 3 AND http_status < 400 ORDER BY lat, lng, attempts
)
SELECT city_id, attempts, city_ascii AS city, country, iso3,
       CASE WHEN json_type(doc, '$.weather[0].description') = 'VARCHAR' THEN doc ->> '$.weather[0].description' END
           AS weather_descr,
       CASE WHEN json_type(doc, '$.weather[0].main') = 'VARCHAR' THEN doc ->> '$.weather[0].main' END AS weather,
       TRY_CAST((doc -> '$.main.temp')::VARCHAR AS DOUBLE) AS temp,
       TRY_CAST((doc -> '$.main.feels_like')::VARCHAR AS DOUBLE) AS feels_like,
       TRY_CAST((doc -> '$.wind.speed')::VARCHAR AS DOUBLE) AS wind_speed,
       TRY_CAST((doc -> '$.coord.lat')::VARCHAR AS DOUBLE) AS lat,
       TRY_CAST((doc -> '$.coord.lon')::VARCHAR AS DOUBLE) AS lng,
       fetched_at
FROM world_cities JOIN first_success USING (lat, lng)
WHERE doc IS NOT NULL
