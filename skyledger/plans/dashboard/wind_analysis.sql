-- uses: exact_readings
SELECT city, round(total / (readings * 1e7)) / 100 AS avg_wind_speed, round(peak / 1e7) / 100 AS max_wind_speed,
       ['Calm', 'Light Breeze', 'Moderate Wind', 'Strong Wind'][
           4 - len(list_filter([3, 8, 14], lambda border: total < border * readings * 1000000000))
       ] AS wind_category
FROM (
    SELECT city, count(wind_units) AS readings, sum(wind_units) AS total, max(wind_units) AS peak
    FROM exact_readings
    GROUP BY ALL
)
