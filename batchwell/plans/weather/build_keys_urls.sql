WITH encoded AS (
    SELECT city_id,
           'weather.example/lookup?q=' || replace(url_encode(coalesce(city, '')), '%20', '+')
               || '&country=' || replace(url_encode(coalesce(country, '')), '%20', '+') AS address,
           replace(url_encode(coalesce(iso3, '')), '%20', '+') AS folder
    FROM world_cities
)
SELECT city_id, 'https://' || address AS url, address,
       '20240310T120000/' || folder || '/data_from_' || city_id || '.csv' AS object_key
FROM encoded
