SELECT city_id, nullif(city, '') AS city, nullif(city_ascii, '') AS city_ascii, lat, lng,
       nullif(country, '') AS country, nullif(iso2, '') AS iso2, nullif(iso3, '') AS iso3, population
FROM world_cities
