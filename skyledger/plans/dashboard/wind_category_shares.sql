-- uses: exact_readings
SELECT city, wind_category, count(*) AS hours, 100 * count(*) / sum(count(*)) OVER (PARTITION BY city) AS percentage,
       max(peak) AS max_wind_speed
FROM (
    SELECT city, peak,
           ['Calm', 'Light Breeze', 'Moderate Wind', 'Strong Wind'][
               1 + len(list_filter([3, 8, 14], lambda border: total >= border * readings * 1000000000))
           ] AS wind_category
    FROM (
        SELECT city, hour, count(*) AS readings, sum(wind_units) AS total, max(wind_speed) AS peak
        FROM exact_readings
        WHERE city IS NOT NULL AND hour IS NOT NULL AND wind_speed IS NOT NULL
        GROUP BY ALL
    )
)
GROUP BY city, wind_category
