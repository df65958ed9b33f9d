SELECT * FROM rating_history
UNION ALL
SELECT * REPLACE (TIMESTAMPTZ '2024-03-10 07:00:00+00' AS logical_date)
FROM rating_history h
WHERE h.logical_date = TIMESTAMPTZ '2024-03-10 06:00:00+00'
