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
), newest AS (
    SELECT * FROM fetched
    WHERE fod_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fod_id ORDER BY fetched_at DESC, fetch_id DESC, record_no DESC) = 1
), merged AS (
    SELECT fod_id,
           if(json_exists(record, '$.LATITUDE'), n.latitude, w.latitude) AS latitude,
           if(json_exists(record, '$.LONGITUDE'), n.longitude, w.longitude) AS longitude,
           if(json_exists(record, '$.COUNTY'), n.county, w.county) AS county,
           if(json_exists(record, '$.FIRE_YEAR'), n.fire_year, w.fire_year) AS fire_year,
           if(json_exists(record, '$.STAT_CAUSE_CODE'), n.stat_cause_code, w.stat_cause_code) AS stat_cause_code,
           if(json_exists(record, '$.STAT_CAUSE_DESCR'), n.stat_cause_descr, w.stat_cause_descr) AS stat_cause_descr
    FROM wildfires w FULL JOIN newest n USING (fod_id)
)
SELECT m.*,
       CASE WHEN w.fod_id IS NULL THEN 'insert'
            WHEN m.latitude IS DISTINCT FROM w.latitude
              OR m.longitude IS DISTINCT FROM w.longitude
              OR m.county IS DISTINCT FROM w.county
              OR m.fire_year IS DISTINCT FROM w.fire_year
              OR m.stat_cause_code IS DISTINCT FROM w.stat_cause_code
              OR m.stat_cause_descr IS DISTINCT FROM w.stat_cause_descr THEN 'update'
            ELSE 'keep' END AS merge_action
FROM merged m LEFT JOIN wildfires w ON w.fod_id = m.fod_id
