WITH parsed AS (
    SELECT *, CASE WHEN http_status < 400 THEN TRY_CAST(body AS JSON) END AS doc FROM api_pages
), unwrapped AS (
    SELECT * REPLACE (CASE WHEN json_type(doc) = 'VARCHAR' THEN TRY_CAST(doc ->> '$' AS JSON) ELSE doc END AS doc)
    FROM parsed
), answers AS (
    SELECT *, CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END AS records FROM unwrapped
), missing AS (
    SELECT pull_id, unnest(range(max(total_count))) AS place FROM api_pages GROUP BY pull_id
    EXCEPT
    SELECT pull_id, unnest(range(page_start, page_start + len(records))) FROM answers
), stretches AS (
    SELECT *, place - row_number() OVER (PARTITION BY pull_id ORDER BY place) AS stretch FROM missing
)
SELECT pull_id, min(place) AS gap_start, max(place) + 1 AS gap_end, count(*) AS missing_rows
FROM stretches
GROUP BY pull_id, stretch
