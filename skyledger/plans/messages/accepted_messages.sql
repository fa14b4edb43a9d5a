-- The accepted messages with their position and arrival time.
-- uses: checked_messages
SELECT topic_partition, topic_offset, broker_timestamp, city, temperature, humidity, weather_main,
       weather_description, wind_speed, api_timestamp, ingestion_timestamp
FROM checked_messages
WHERE reason IS NULL
