WITH indexed AS (
    SELECT *, row_number() OVER (ORDER BY fod_id) - 1 AS row_index FROM wildfires
)
SELECT '20240310T120000' AS run_key, row_index // 5000 * 5000 AS page_start, fod_id, fire_year, discovery_doy,
       stat_cause_code, nullif(stat_cause_descr, '') AS stat_cause_descr, latitude, longitude,
       nullif(state_code, '') AS state_code, nullif(county, '') AS county, nullif(fire_name, '') AS fire_name, fire_size
FROM indexed
