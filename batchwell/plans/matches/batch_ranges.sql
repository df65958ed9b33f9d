WITH paged AS (
    SELECT *, (row_number() OVER (ORDER BY match_no) - 1) // 80 AS batch_id FROM match_scores
)
SELECT batch_id, 80 * batch_id AS batch_start, 80 * batch_id + 80 AS batch_end, count(*) AS row_count,
       min(match_no) AS first_match_no, max(match_no) AS last_match_no
FROM paged
GROUP BY batch_id
