WITH parsed AS (
    SELECT *, CASE WHEN http_status < 400 THEN TRY_CAST(body AS JSON) END AS doc FROM api_pages
), unwrapped AS (
    SELECT * REPLACE (CASE WHEN json_type(doc) = 'VARCHAR' THEN TRY_CAST(doc ->> '$' AS JSON) ELSE doc END AS doc)
    FROM parsed
), answers AS (
    SELECT *, CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END AS records FROM unwrapped
), elements AS (
    SELECT fetch_id, fetched_at, page_start, unnest(records) AS record, unnest(range(len(records)))::INT AS record_no
    FROM answers
    WHERE list_bool_and([coalesce(json_type(record) = 'OBJECT', false) FOR record IN records])
), fetched AS (
    SELECT *,
           TRY_CAST(regexp_extract((record -> '$.FOD_ID')::VARCHAR, '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS fod_id,
           TRY_CAST((record -> '$.LATITUDE')::VARCHAR AS DOUBLE) AS latitude,
           TRY_CAST((record -> '$.LONGITUDE')::VARCHAR AS DOUBLE) AS longitude,
           CASE WHEN json_type(record, '$.COUNTY') = 'VARCHAR' THEN record ->> '$.COUNTY' END AS county,
           TRY_CAST(regexp_extract((record -> '$.FIRE_YEAR')::VARCHAR, '^(-?\d+)(\.0+)?$', 1) AS INT) AS fire_year,
           TRY_CAST((record -> '$.STAT_CAUSE_CODE')::VARCHAR AS DOUBLE) AS stat_cause_code,
           CASE WHEN json_type(record, '$.STAT_CAUSE_DESCR') = 'VARCHAR' THEN record ->> '$.STAT_CAUSE_DESCR' END
               AS stat_cause_descr
    FROM elements
)
SELECT fetch_id, record_no, page_start + record_no AS row_index,
       fod_id, latitude, longitude, county, fire_year, stat_cause_code, stat_cause_descr
FROM fetched
