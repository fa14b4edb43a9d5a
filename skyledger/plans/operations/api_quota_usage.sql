SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS requests,
       count(*) FILTER (status_code = 429) AS throttled, max(in_minute) AS peak_per_minute,
       (max(in_minute) + 59) // 60 AS keys_needed
FROM (
    SELECT *, count(*) OVER (PARTITION BY floor(epoch(fetched_at) / 60)) AS in_minute
    FROM (SELECT DISTINCT * EXCLUDE (response_id) FROM api_responses)
)
GROUP BY ALL
