-- uses: exact_readings
WITH checked AS (
    SELECT *, unnest([0, 5, 15, 60, 120, 360, 1440, 2880]) AS wait_minutes,
           (epoch_us(processing_timestamp) - epoch_us(hour)) / 60e6 - 60 AS overdue_minutes
    FROM exact_readings
    WHERE city IS NOT NULL AND hour IS NOT NULL
), hours AS (
    SELECT wait_minutes, count(*) AS readings, count(*) FILTER (overdue_minutes > wait_minutes) AS late,
           abs(avg(temperature) FILTER (overdue_minutes <= wait_minutes) - avg(temperature)) AS miss
    FROM checked
    GROUP BY wait_minutes, city, hour
)
SELECT wait_minutes, sum(late)::BIGINT AS late_rows, 100 * late_rows / sum(readings) AS late_pct,
       count(*) FILTER (late = readings) AS hours_lost, count(*) FILTER (late > 0 AND late < readings) AS hours_changed,
       avg(miss) FILTER (late > 0) AS mean_abs_error, max(miss) FILTER (late > 0) AS max_abs_error
FROM hours
GROUP BY wait_minutes
