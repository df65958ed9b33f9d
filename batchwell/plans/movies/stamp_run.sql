SELECT *, TIMESTAMPTZ '2024-03-10 12:00:00+00' AS logical_date, '20240310T120000' AS run_key FROM movies_source
