WITH numbers AS (
    SELECT list_id, (generate_subscripts(elements, 1) - 1)::INT AS map_index, unnest(elements).number AS number
    FROM task_lists
)
SELECT list_id, if(map_index IN (1, 4), 'a', 'b') AS reader, map_index, number
FROM numbers
WHERE map_index BETWEEN 1 AND 4
