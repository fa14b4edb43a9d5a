SELECT city_key, coalesce(readings, 0) AS readings, coalesce(spellings, 0) AS spellings, last_processed,
       CASE
           WHEN listed IS NULL THEN 'unlisted'
           WHEN last_processed IS NULL THEN 'silent'
           WHEN last_processed + INTERVAL 1 HOUR < (SELECT max(processing_timestamp) FROM raw_weather) THEN 'stale'
           ELSE 'fresh'
       END AS status
FROM (
    SELECT lower(trim(city, ' ')) AS city_key, count(*) AS readings, count(DISTINCT city) AS spellings,
           max(processing_timestamp) AS last_processed
    FROM raw_weather
    WHERE city IS NOT NULL
    GROUP BY ALL
)
FULL JOIN (SELECT DISTINCT lower(trim(city, ' ')) AS city_key, true AS listed FROM cities) USING (city_key)
