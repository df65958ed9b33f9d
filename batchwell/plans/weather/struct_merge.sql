WITH answers AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM weather_responses
), keyed AS (
    SELECT *, json_keys(doc, '$.coord') AS coord_keys, json_keys(doc, '$.main') AS main_keys FROM answers
)
SELECT response_id,
       CASE WHEN list_contains(main_keys, 'lat') THEN TRY_CAST((doc -> '$.main.lat')::VARCHAR AS DOUBLE)
            WHEN list_contains(coord_keys, 'lat') THEN TRY_CAST((doc -> '$.coord.lat')::VARCHAR AS DOUBLE)
            ELSE lat END AS lat,
       CASE WHEN list_contains(main_keys, 'lon') THEN TRY_CAST((doc -> '$.main.lon')::VARCHAR AS DOUBLE)
            WHEN list_contains(coord_keys, 'lon') THEN TRY_CAST((doc -> '$.coord.lon')::VARCHAR AS DOUBLE)
            ELSE lng END AS lon,
       CASE WHEN list_contains(main_keys, 'temp') THEN TRY_CAST((doc -> '$.main.temp')::VARCHAR AS DOUBLE)
            WHEN list_contains(coord_keys, 'temp') THEN TRY_CAST((doc -> '$.coord.temp')::VARCHAR AS DOUBLE)
            END AS temp,
       CASE WHEN list_contains(main_keys, 'feels_like') THEN TRY_CAST((doc -> '$.main.feels_like')::VARCHAR AS DOUBLE)
            WHEN list_contains(coord_keys, 'feels_like') THEN TRY_CAST((doc -> '$.coord.feels_like')::VARCHAR AS DOUBLE)
            END AS feels_like,
       list_unique(list_concat(['lat', 'lon'], coord_keys, main_keys))::INT AS key_count
FROM keyed
