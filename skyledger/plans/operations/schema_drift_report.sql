-- uses: message_objects
WITH objects AS (
    SELECT *, ['city', 'temperature', 'humidity', 'weather_main', 'weather_description', 'wind_speed', 'api_timestamp',
               'ingestion_timestamp'] AS wire_keys
    FROM message_objects
    WHERE body IS NOT NULL
), keys AS (
    SELECT *, json_type(members[-list_position(list_reverse(key_names), key_name)]) AS found
    FROM (SELECT *, unnest(list_distinct(key_names || wire_keys)) AS key_name FROM objects)
)
SELECT key_name,
       CASE
           WHEN found = 'VARCHAR' THEN 'string'
           WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE coalesce(lower(found), 'absent')
       END AS json_type,
       list_contains(wire_keys, key_name) AS expected, count(*) AS messages,
       min(broker_timestamp) AS first_seen, max(broker_timestamp) AS last_seen
FROM keys
GROUP BY ALL
