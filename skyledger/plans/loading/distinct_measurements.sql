SELECT city, api_timestamp, temperature, humidity, weather_main, weather_description, wind_speed,
       count(*) OVER polled AS polls, min(ingestion_timestamp) OVER polled AS first_ingested,
       count(DISTINCT temperature) OVER polled > 1 AS revised
FROM raw_weather
WHERE city IS NOT NULL AND api_timestamp IS NOT NULL
WINDOW polled AS (PARTITION BY city, api_timestamp)
QUALIFY row_number() OVER (
    PARTITION BY city, api_timestamp
    ORDER BY processing_timestamp DESC, temperature DESC, humidity DESC NULLS LAST, weather_main DESC NULLS LAST,
             weather_description DESC NULLS LAST, wind_speed DESC NULLS LAST
) = 1
