WITH numbers AS (
    SELECT list_id, (generate_subscripts(elements, 1) - 1)::INT AS map_index, unnest(elements).number AS number
    FROM task_lists
)
SELECT *, number + 42 AS result FROM numbers
