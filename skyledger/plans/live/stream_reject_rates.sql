-- uses: checked_messages
SELECT to_timestamp((floor(epoch(broker_timestamp) / 900) - quarters_back) * 900) AS window_start,
       count(*) AS messages, count(*) - count(reason) AS accepted,
       count(*) FILTER (reason = 'malformed_json') AS malformed_json,
       count(*) FILTER (reason = 'missing_temperature') AS missing_temperature,
       count(*) FILTER (reason = 'type_error') AS type_error, 100 * count(reason) / count(*) AS reject_pct
FROM (SELECT *, unnest(range(4)) AS quarters_back FROM checked_messages)
GROUP BY ALL
