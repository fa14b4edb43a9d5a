-- uses: checked_messages
SELECT topic_partition, topic_offset, true AS recovered, city, temperature, humidity, weather_main,
       weather_description, wind_speed, api_timestamp, ingestion_timestamp
FROM checked_messages
WHERE reason IS NOT NULL AND temperature IS NOT NULL
UNION ALL BY NAME
SELECT topic_partition, topic_offset, false AS recovered FROM checked_messages WHERE temperature IS NULL
