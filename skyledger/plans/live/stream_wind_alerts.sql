-- uses: accepted_messages
SELECT topic_partition, topic_offset, city, broker_timestamp, wind_speed,
       if(wind_speed >= 14, 'raised', 'cleared') AS event
FROM accepted_messages
WHERE city IS NOT NULL AND (wind_speed >= 14 OR wind_speed < 8)
QUALIFY (wind_speed >= 14) <> lag(wind_speed >= 14, 1, false) OVER (
    PARTITION BY city ORDER BY broker_timestamp, topic_partition, topic_offset
)
