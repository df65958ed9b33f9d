WITH indexed AS (
    SELECT *, row_number() OVER (ORDER BY fod_id) - 1 AS row_index FROM wildfires
)
SELECT row_index, fod_id, latitude, longitude, county, fire_year, stat_cause_code, stat_cause_descr
FROM indexed
WHERE row_index BETWEEN 500 AND 5499
