SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS zip_lat, avg(geolocation_lng) AS zip_lng,
       min(lower(trim(geolocation_city))) AS zip_city, min(upper(trim(geolocation_state))) AS zip_state
FROM geolocation GROUP BY 1
