-- uses: checked_messages
SELECT *
FROM (
    SELECT topic_partition, topic_offset, city, list_filter(
        ['city', 'temperature', 'humidity', 'weather_main', 'weather_description', 'wind_speed', 'api_timestamp',
         'ingestion_timestamp'],
        lambda name: NOT list_contains(key_names, name)
    ) AS missing
    FROM checked_messages
    WHERE texts[2] IS NOT NULL
)
WHERE len(missing) > 0
