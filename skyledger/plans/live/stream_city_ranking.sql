-- uses: exact_readings
SELECT city, readings,
       round(total / (readings * 1e7)) / 100 AS avg_temp,
       round(coldest / 1e7) / 100 AS min_temp,
       round(warmest / 1e7) / 100 AS max_temp,
       round((warmest - coldest) / 1e7) / 100 AS temp_range,
       rank() OVER (ORDER BY total * 1000000000 // readings DESC) AS rank_hottest
FROM (
    SELECT city, count(*) AS readings, sum(temp_units) AS total, min(temp_units) AS coldest, max(temp_units) AS warmest
    FROM exact_readings
    GROUP BY ALL
)
