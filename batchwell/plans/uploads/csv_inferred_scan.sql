WITH objects AS (
    SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines
    FROM landed_files
    WHERE dataset = 'cities'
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
)
SELECT object_key,
       f[list_position(header, 'city_ascii')] AS city_ascii,
       TRY_CAST(regexp_extract(f[list_position(header, 'lat')], '^[-+.\deE]+$') AS DOUBLE) AS lat,
       TRY_CAST(regexp_extract(f[list_position(header, 'lng')], '^[-+.\deE]+$') AS DOUBLE) AS lng,
       f[list_position(header, 'country')] AS country,
       f[list_position(header, 'iso2')] AS iso2,
       f[list_position(header, 'iso3')] AS iso3
FROM records
WHERE len(f) = len(header) AND list_has_all(header, ['city_ascii', 'lat', 'lng', 'country', 'iso2', 'iso3'])
