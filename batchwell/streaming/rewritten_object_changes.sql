WITH paired AS (
    SELECT put_id, object_key, csv_text, lag(put_id) OVER by_key AS previous_put_id,
           lag(csv_text) OVER by_key AS previous_text
    FROM landed_files
    WINDOW by_key AS (PARTITION BY object_key ORDER BY put_id)
), records AS (
    SELECT put_id, object_key, previous_put_id, true AS is_new,
           unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS record_text
    FROM paired
    UNION ALL
    SELECT put_id, object_key, previous_put_id, false, unnest(regexp_split_to_array(previous_text, '\r?\n')[2:])
    FROM paired
)
SELECT put_id, object_key, previous_put_id, record_text,
       count(*) FILTER (NOT is_new) AS copies_before, count(*) FILTER (is_new) AS copies_after
FROM records
WHERE record_text <> ''
GROUP BY ALL
HAVING copies_before <> copies_after
