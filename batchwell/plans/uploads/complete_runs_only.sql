WITH counted AS (
    SELECT * FROM landed_files
    WHERE batch_no >= 0 AND batch_no < batch_count
    QUALIFY put_id = max(put_id) OVER (PARTITION BY dataset, feed, logical_date, batch_count, batch_no)
), complete AS (
    SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM counted
    QUALIFY count(*) OVER (PARTITION BY dataset, feed, logical_date, batch_count) = batch_count
), numbered AS (
    SELECT put_id, generate_subscripts(lines, 1)::INT AS line_no, dataset, feed, logical_date, batch_no,
           unnest(lines) AS record_text
    FROM complete
)
SELECT * FROM numbered WHERE line_no > 1 AND record_text <> ''
