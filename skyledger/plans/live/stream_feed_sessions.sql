WITH fetches AS (
    SELECT city, ingestion_timestamp AS fetched, count(*) AS copies,
           fetched > lag(ingestion_timestamp) OVER (PARTITION BY city ORDER BY fetched) + INTERVAL 1 HOUR AS opens
    FROM raw_weather
    WHERE city IS NOT NULL AND ingestion_timestamp IS NOT NULL
    GROUP BY city, ingestion_timestamp
)
SELECT city, min(fetched) AS started_at, max(fetched) AS ended_at, sum(copies)::BIGINT AS readings
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY fetched) AS session_no FROM fetches)
GROUP BY city, session_no
