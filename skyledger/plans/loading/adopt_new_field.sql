-- uses: checked_messages
WITH sent AS (
    SELECT broker_timestamp < TIMESTAMPTZ '2025-10-27 00:00:00+00' AS is_loaded,
           struct_pack(city, temperature, humidity, weather_main, weather_description, wind_speed, api_timestamp,
                       ingestion_timestamp) AS observation,
           members[-list_position(list_reverse(key_names), 'pressure')] ->> '$' AS written,
           if(regexp_full_match(written, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(written AS DOUBLE)), try_cast(written AS DOUBLE), NULL) AS pressure
    FROM checked_messages
    WHERE reason IS NULL
)
SELECT raw_weather.*, pressure
FROM raw_weather
LEFT JOIN (SELECT observation, max(pressure) AS pressure FROM sent WHERE is_loaded GROUP BY observation)
    ON observation IS NOT DISTINCT FROM struct_pack(city, temperature, humidity, weather_main, weather_description,
                                                    wind_speed, api_timestamp, ingestion_timestamp)
UNION ALL
SELECT observation.*, TIMESTAMPTZ '2025-10-28 00:00:00+00', pressure FROM sent WHERE NOT is_loaded
