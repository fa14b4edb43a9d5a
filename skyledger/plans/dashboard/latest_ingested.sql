SELECT *
FROM raw_weather
ORDER BY ingestion_timestamp DESC NULLS LAST, city NULLS FIRST, temperature, humidity NULLS FIRST,
         weather_main NULLS FIRST, weather_description NULLS FIRST, wind_speed NULLS FIRST,
         api_timestamp NULLS FIRST, processing_timestamp
LIMIT 10
