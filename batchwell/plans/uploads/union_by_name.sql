WITH objects AS (
    SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines
    FROM landed_files
    WHERE dataset = 'wildfires'
    QUALIFY put_id = max(put_id) OVER (PARTITION BY object_key)
), numbered AS (
    SELECT dataset, object_key, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM objects
), split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS f
    FROM numbered
), records AS (
    SELECT r.*, h.f AS header
    FROM split r JOIN split h USING (dataset, object_key)
    WHERE r.line_no > 1 AND r.line <> '' AND h.line_no = 1
), named AS (
    SELECT object_key,
           f[list_position(header, 'FOD_ID')] AS fod_id,
           f[list_position(header, 'LATITUDE')] AS latitude,
           f[list_position(header, 'LONGITUDE')] AS longitude,
           f[list_position(header, 'COUNTY')] AS county,
           f[list_position(header, 'FIRE_YEAR')] AS fire_year,
           f[list_position(header, 'STAT_CAUSE_CODE')] AS stat_cause_code,
           f[list_position(header, 'STAT_CAUSE_DESCR')] AS stat_cause_descr,
           f[list_position(header, 'REMARK')] AS remark
    FROM records
    WHERE len(f) = len(header)
)
SELECT * REPLACE (
    TRY_CAST(regexp_extract(fod_id, '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS fod_id,
    TRY_CAST(regexp_extract(latitude, '^[-+.\deE]+$') AS DOUBLE) AS latitude,
    TRY_CAST(regexp_extract(longitude, '^[-+.\deE]+$') AS DOUBLE) AS longitude,
    TRY_CAST(regexp_extract(fire_year, '^([+-]?\d+)(\.0)?$', 1) AS INT) AS fire_year,
    TRY_CAST(regexp_extract(stat_cause_code, '^[-+.\deE]+$') AS DOUBLE) AS stat_cause_code
)
FROM named
