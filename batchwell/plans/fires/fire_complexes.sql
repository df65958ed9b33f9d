WITH RECURSIVE placed AS (
    SELECT * FROM wildfires WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), links AS MATERIALIZED (
    SELECT a.fod_id, b.fod_id AS other
    FROM (SELECT *, discovery_doy::BIGINT + unnest([-1, 0, 1]) AS close_day FROM placed) a
    JOIN placed b ON a.fire_year = b.fire_year AND a.close_day = b.discovery_doy
    WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) <= 1
), reached(fod_id, other) AS (
    SELECT fod_id, fod_id FROM wildfires
    UNION
    SELECT reached.fod_id, links.other FROM reached JOIN links ON links.fod_id = reached.other
)
SELECT fod_id, min(other) AS complex_id, count(*) AS complex_size FROM reached GROUP BY fod_id
