-- uses: accepted_messages
SELECT snapshot, city, date_trunc('hour', api_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM (
    SELECT *, unnest(if(broker_timestamp < TIMESTAMPTZ '2025-10-26 12:00:00+00', [1, 2], [2])) AS snapshot
    FROM accepted_messages
)
GROUP BY ALL
