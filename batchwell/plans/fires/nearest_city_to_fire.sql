WITH pairs AS (
    SELECT fod_id, city_id, city_ascii AS city,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - latitude) / 2), 2)
               + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(lng - longitude) / 2), 2)
           ))) AS distance_km
    FROM wildfires
    -- Half a degree of latitude is more than 50 km.
    JOIN world_cities ON lat BETWEEN latitude - 0.5 AND latitude + 0.5
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND abs(lat) <= 90 AND abs(lng) <= 180
), nearest AS (
    SELECT DISTINCT ON (fod_id) * FROM pairs WHERE distance_km <= 50 ORDER BY fod_id, distance_km, city_id
)
SELECT fod_id, city_id, city, distance_km FROM wildfires LEFT JOIN nearest USING (fod_id)
