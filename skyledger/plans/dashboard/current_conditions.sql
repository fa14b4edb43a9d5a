SELECT *
FROM raw_weather
WHERE city IS NOT NULL AND api_timestamp <= processing_timestamp + INTERVAL 24 HOURS
QUALIFY row_number() OVER (
    PARTITION BY city
    ORDER BY api_timestamp DESC, processing_timestamp DESC, temperature DESC, humidity DESC NULLS LAST,
             weather_main DESC NULLS LAST, weather_description DESC NULLS LAST, wind_speed DESC NULLS LAST,
             ingestion_timestamp DESC NULLS LAST
) = 1
