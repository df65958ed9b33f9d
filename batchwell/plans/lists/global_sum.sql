WITH numbers AS (
    SELECT list_id, (generate_subscripts(elements, 1) - 1)::INT AS map_index, unnest(elements).number AS number
    FROM task_lists
)
SELECT count(number) AS mapped, coalesce(sum(number::HUGEINT + 42), 0)::BIGINT AS total FROM numbers
