SELECT *, logical_date = max(logical_date) OVER () AS is_current
FROM rating_history
QUALIFY logical_date = max(logical_date) OVER (PARTITION BY id, imdb_id)
