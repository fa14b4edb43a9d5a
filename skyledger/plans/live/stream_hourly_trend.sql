-- uses: accepted_messages
SELECT city, date_trunc('hour', api_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS readings,
       avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp,
       avg(humidity) AS avg_humidity
FROM accepted_messages
GROUP BY ALL
