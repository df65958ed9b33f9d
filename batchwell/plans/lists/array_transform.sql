WITH numbers AS (
    SELECT list_id, (generate_subscripts(elements, 1) - 1)::INT AS map_index, unnest(elements).number AS number
    FROM task_lists
)
SELECT list_id, map_index // 5 AS slice_no, (sum(count(*)) OVER (PARTITION BY list_id))::INT AS list_length,
       count(*)::INT AS slice_length,
       string_agg(coalesce((number::HUGEINT + 42)::VARCHAR, 'null'), ',' ORDER BY map_index) AS slice_text
FROM numbers
GROUP BY list_id, slice_no
