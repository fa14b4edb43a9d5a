-- uses: hourly_means
SELECT * REPLACE (
    if(abs(change_1h) <= 1e-9, 0, change_1h) AS change_1h, if(abs(change_24h) <= 1e-9, 0, change_24h) AS change_24h
)
FROM (
    SELECT own.city, own.hour, own.avg_temp,
           own.avg_temp - max(past.avg_temp) FILTER (past.hour = own.hour - INTERVAL 1 HOUR) AS change_1h,
           own.avg_temp - max(past.avg_temp) FILTER (past.hour = own.hour - INTERVAL 24 HOURS) AS change_24h,
           avg(past.avg_temp) FILTER (past.hour > own.hour - INTERVAL 24 HOURS) AS moving_24h,
           count(*) FILTER (past.hour > own.hour - INTERVAL 24 HOURS) AS hours_in_window
    FROM hourly_means AS own
    JOIN hourly_means AS past ON past.city = own.city AND epoch(own.hour) - epoch(past.hour) BETWEEN 0 AND 86400
    GROUP BY own.city, own.hour, own.avg_temp
)
