-- uses: measured
SELECT city, min(api_timestamp) AS started_at, max(api_timestamp) AS ended_at, temperature, count(*) AS measurements
FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY api_timestamp)
              - row_number() OVER (PARTITION BY city, temperature ORDER BY api_timestamp) AS run
    FROM measured
)
GROUP BY city, temperature, run
HAVING count(*) >= 3 AND max(api_timestamp) >= min(api_timestamp) + INTERVAL 3 HOURS
