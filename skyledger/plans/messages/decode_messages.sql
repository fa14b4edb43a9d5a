-- uses: checked_messages
SELECT topic_partition, topic_offset, raw_text, body IS NOT NULL AS is_object, key_names, city, temperature,
       humidity, weather_main, weather_description, wind_speed, api_timestamp, ingestion_timestamp
FROM checked_messages
