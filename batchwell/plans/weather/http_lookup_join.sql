WITH indexed AS (
    SELECT *, row_number() OVER (ORDER BY city_id) - 1 AS row_index FROM world_cities
), first_answer AS (
    SELECT DISTINCT ON (lat, lng) *
    FROM weather_responses
    WHERE logical_date = TIMESTAMPTZ '2024-03-10 12:00:00+00'
    ORDER BY lat, lng, response_id
), asked AS (
    SELECT city_id, row_index // 5 AS batch_id, city_ascii AS city, http_status,
           bool_and(coalesce(http_status < 400, false)) OVER (PARTITION BY row_index // 5) AS batch_ok, body
    FROM indexed LEFT JOIN first_answer USING (lat, lng)
)
SELECT * REPLACE (CASE WHEN batch_ok THEN body END AS body) FROM asked
