WITH numbers AS (
    SELECT list_id, (generate_subscripts(elements, 1) - 1)::INT AS map_index, unnest(elements).number AS number
    FROM task_lists
), answers AS (
    SELECT list_id, (generate_subscripts(replies, 1) - 1)::INT AS map_index, unnest(replies) AS reply FROM task_lists
)
SELECT list_id, map_index, number, reply FROM numbers JOIN answers USING (list_id, map_index)
