SELECT * FROM rating_history WHERE logical_date IS DISTINCT FROM TIMESTAMPTZ '2024-03-10 05:00:00+00'
