WITH answers AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM weather_responses
), elements AS (
    SELECT response_id, unnest(range(len(conditions)))::INT AS map_index, len(conditions)::INT AS list_length,
           unnest(conditions) AS element
    FROM (SELECT response_id, json_extract(doc, '$.weather[*]') AS conditions FROM answers WHERE http_status < 400)
)
SELECT response_id, map_index, list_length,
       CASE WHEN json_type(element, '$.main') = 'VARCHAR' THEN element ->> '$.main' END AS weather,
       CASE WHEN json_type(element, '$.description') = 'VARCHAR' THEN element ->> '$.description' END AS weather_descr
FROM elements
