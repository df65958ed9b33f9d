WITH objects AS (
    SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines
    FROM landed_files
    WHERE dataset = 'matches'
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
), typed AS (
    SELECT *, try_strptime(regexp_extract(f[1], '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y') AS match_date,
           [TRY_CAST(regexp_extract(field, '^[+-]?\d+$') AS INT) FOR field IN f] AS n
    FROM records
)
SELECT object_key, match_date, f[2] AS home_team, f[3] AS away_team, n[4] AS fthg, n[5] AS ftag, f[6] AS ftr,
       n[7] AS hthg, n[8] AS htag, f[9] AS htr, f[10] AS referee, n[11] AS home_shots, n[12] AS away_shots,
       n[13] AS hst, n[14] AS ast, n[15] AS hf, n[16] AS af, n[17] AS hc, n[18] AS ac, n[19] AS hy, n[20] AS ay,
       n[21] AS hr, n[22] AS ar
FROM typed
WHERE len(f) = 22
  AND (f[1] IS NULL OR match_date IS NOT NULL)
  AND list_bool_and([f[i] IS NULL OR n[i] IS NOT NULL FOR i IN list_concat([4, 5, 7, 8], range(11, 23))])
