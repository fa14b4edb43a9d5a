-- uses: measured
SELECT city, sum(polls)::BIGINT AS polls, sum(poll_sum) / sum(polls) AS poll_mean, count(*) AS measurements,
       avg(temperature) AS measurement_mean, sum(held) AS covered_seconds,
       sum(held * temperature) / nullif(sum(held), 0) AS time_mean
FROM (
    SELECT *, least(3600, coalesce(epoch_us(lead(api_timestamp) OVER later) - epoch_us(api_timestamp), 0) / 1e6) AS held
    FROM measured
    WINDOW later AS (PARTITION BY city ORDER BY api_timestamp)
)
GROUP BY city
