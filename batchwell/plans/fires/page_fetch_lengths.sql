WITH parsed AS (
    SELECT *, CASE WHEN http_status < 400 THEN TRY_CAST(body AS JSON) END AS doc FROM api_pages
), unwrapped AS (
    SELECT * REPLACE (CASE WHEN json_type(doc) = 'VARCHAR' THEN TRY_CAST(doc ->> '$' AS JSON) ELSE doc END AS doc)
    FROM parsed
), answers AS (
    SELECT *, CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END AS records FROM unwrapped
), tried AS (
    SELECT *, coalesce(http_status < 400, false) AS succeeded,
           (row_number() OVER (PARTITION BY pull_id, page_start, page_limit ORDER BY fetch_id))::INT AS attempts
    FROM answers
    QUALIFY attempts <= 3
)
SELECT pull_id, page_start, page_limit, attempts, succeeded, len(records)::INT AS data_length
FROM tried
WINDOW request AS (PARTITION BY pull_id, page_start, page_limit)
QUALIFY attempts = coalesce(min(attempts) FILTER (succeeded) OVER request, max(attempts) OVER request)
