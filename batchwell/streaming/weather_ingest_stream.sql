WITH answers AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM weather_responses
), sorted AS (
    SELECT *,
           CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
                WHEN doc IS NULL THEN 'malformed'
                ELSE 'stored' END AS fate
    FROM answers
)
SELECT logical_date, count(*) FILTER (fate = 'stored') AS stored, count(*) FILTER (fate = 'failed') AS failed,
       count(*) FILTER (fate = 'malformed') AS malformed,
       count(*) FILTER (fate = 'stored' AND fetched_at >= logical_date + INTERVAL 2 HOUR) AS late,
       avg(TRY_CAST((doc -> '$.main.temp')::VARCHAR AS DOUBLE)) FILTER (fate = 'stored') AS avg_temp
FROM sorted
GROUP BY logical_date
