-- Every message with its typed fields, those that failed to convert, and the reason why it is refused.
-- uses: message_objects
WITH written AS (
    SELECT *, list_transform(
        ['city', 'temperature', 'humidity', 'weather_main', 'weather_description', 'wind_speed', 'api_timestamp',
         'ingestion_timestamp'],
        lambda name: members[-list_position(list_reverse(key_names), name)] ->> '$'
    ) AS texts
    FROM message_objects
), converted AS (
    SELECT *,
           list_transform([texts[2], texts[6]], lambda number: if(
               regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND isfinite(try_cast(number AS DOUBLE)), try_cast(number AS DOUBLE), NULL
           )) AS numbers,
           list_transform(texts[7:8], lambda moment: try_cast(CASE
               WHEN regexp_full_match(moment, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?') THEN moment || 'Z'
               WHEN regexp_full_match(moment, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)') THEN moment
           END AS TIMESTAMPTZ)) AS moments
    FROM written
), typed AS (
    SELECT *, texts[1] AS city, numbers[1] AS temperature,
           if(regexp_full_match(texts[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND try_cast(texts[3] AS DECIMAL(38, 18)) % 1 = 0, try_cast(texts[3] AS BIGINT), NULL) AS humidity,
           texts[4] AS weather_main, texts[5] AS weather_description, numbers[2] AS wind_speed,
           moments[1] AS api_timestamp, moments[2] AS ingestion_timestamp
    FROM converted
)
SELECT *,
       list_filter([
           if(texts[2] IS NOT NULL AND temperature IS NULL, 'temperature', NULL),
           if(texts[3] IS NOT NULL AND humidity IS NULL, 'humidity', NULL),
           if(texts[6] IS NOT NULL AND wind_speed IS NULL, 'wind_speed', NULL),
           if(texts[7] IS NOT NULL AND api_timestamp IS NULL, 'api_timestamp', NULL),
           if(texts[8] IS NOT NULL AND ingestion_timestamp IS NULL, 'ingestion_timestamp', NULL)
       ], lambda name: name IS NOT NULL) AS failed_fields,
       CASE
           WHEN body IS NULL THEN 'malformed_json'
           WHEN texts[2] IS NULL THEN 'missing_temperature'
           WHEN len(failed_fields) > 0 THEN 'type_error'
       END AS reason
FROM typed
