-- uses: checked_messages
SELECT topic_partition, topic_offset, city, temperature, humidity, weather_main, weather_description, wind_speed,
       api_timestamp, ingestion_timestamp, failed_fields
FROM checked_messages
WHERE texts[2] IS NOT NULL
