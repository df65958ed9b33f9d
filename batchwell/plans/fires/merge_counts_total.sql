SELECT false AS is_total, fire_year, count(*) AS fires FROM wildfires WHERE fire_year IS NOT NULL GROUP BY fire_year
UNION ALL
SELECT true, NULL, count(fire_year) FROM wildfires
