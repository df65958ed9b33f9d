WITH objects AS (
    SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines
    FROM landed_files
    WHERE dataset = 'ratings'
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
    SELECT *,
           TRY_CAST(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS movie_id,
           TRY_CAST(regexp_extract(f[2], '^[-+.\deE]+$') AS FLOAT) AS rating,
           TRY_CAST(regexp_extract(f[3], '^[+-]?\d+$') AS INT) AS seconds
    FROM records
)
SELECT object_key, movie_id, rating, to_timestamp(seconds) AS rated_at
FROM typed
WHERE len(f) = 3
  AND (f[1] IS NULL OR movie_id IS NOT NULL)
  AND (f[2] IS NULL OR isfinite(rating))
  AND (f[3] IS NULL OR seconds >= 1)
