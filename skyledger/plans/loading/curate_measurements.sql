-- uses: repair_clock_shift, resolve_city_names
WITH mended AS (
    SELECT shifted.* REPLACE (
               coalesce(listed_city, city) AS city,
               if(temperature - 273.15 BETWEEN -90 AND 60, round(temperature - 273.15, 9), temperature) AS temperature,
               if(humidity BETWEEN 0 AND 100, humidity, NULL) AS humidity,
               if(wind_speed BETWEEN 0 AND 115, wind_speed, NULL) AS wind_speed
           ),
           shift_hours <> 0 OR listed_city <> city OR temperature - 273.15 BETWEEN -90 AND 60
               OR humidity NOT BETWEEN 0 AND 100 OR wind_speed NOT BETWEEN 0 AND 115 AS repaired
    FROM repair_clock_shift AS shifted
    LEFT JOIN resolve_city_names USING (city)
)
SELECT city, api_timestamp, temperature, humidity, weather_main, weather_description, wind_speed,
       count(*) OVER polled AS polls, min(ingestion_timestamp) OVER polled AS first_ingested,
       min(temperature) OVER polled <> max(temperature) OVER polled AS revised,
       count(*) FILTER (repaired) OVER polled AS repaired_polls
FROM mended
WHERE trim(city, ' ') <> '' AND temperature BETWEEN -90 AND 60
  AND (epoch_us(processing_timestamp) - epoch_us(api_timestamp)) / 86400e6 BETWEEN -1 AND 365
WINDOW polled AS (PARTITION BY city, api_timestamp)
QUALIFY 1 = row_number() OVER (
    PARTITION BY city, api_timestamp
    ORDER BY processing_timestamp DESC, temperature DESC, humidity DESC, weather_main DESC, weather_description DESC,
             wind_speed DESC
)
