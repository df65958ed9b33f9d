SELECT *, sink_rows - source_rows AS difference
FROM (SELECT (SELECT count(*) FROM movies_source) AS source_rows, (SELECT count(*) FROM movies_sink) AS sink_rows)
