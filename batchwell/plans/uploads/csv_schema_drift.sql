WITH objects AS (
    SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines
    FROM landed_files
    QUALIFY put_id = max(put_id) OVER (PARTITION BY dataset, object_key)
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
), headings AS (
    SELECT DISTINCT dataset, object_key, unnest(f) AS column_name FROM split WHERE line_no = 1
), cells AS (
    SELECT h.*, f[list_position(header, column_name)] AS cell
    FROM headings h
    LEFT JOIN records r ON r.dataset = h.dataset AND r.object_key = h.object_key AND len(f) = len(header)
    WHERE column_name IS NOT NULL
), typed AS (
    SELECT dataset, column_name,
           max(CASE WHEN cell SIMILAR TO '-?\d+' THEN 1 WHEN cell SIMILAR TO '-?\d+\.\d+' THEN 2
                    WHEN cell IS NOT NULL THEN 3 END) AS width
    FROM cells
    GROUP BY dataset, object_key, column_name
), widened AS (
    SELECT *, max(width) OVER (PARTITION BY dataset, column_name) AS widest FROM typed
), totals AS (
    SELECT dataset, count(*) AS total FROM objects WHERE csv_text <> '' GROUP BY dataset
)
SELECT dataset, column_name, count(*) AS objects_with, total - count(*) AS objects_without,
       ['integer', 'decimal', 'text'][widest] AS inferred_type, count(*) FILTER (width <> widest) AS objects_differing
FROM widened JOIN totals USING (dataset)
GROUP BY dataset, column_name, total, widest
