SELECT CASE grouping(fire_year, stat_cause_descr) WHEN 0 THEN 'cause' WHEN 1 THEN 'year' ELSE 'total' END AS grain,
       fire_year, stat_cause_descr, count(*) AS fires, coalesce(sum(fire_size), 0) AS acres
FROM wildfires
WHERE fire_year IS NOT NULL
GROUP BY ROLLUP (fire_year, stat_cause_descr)
