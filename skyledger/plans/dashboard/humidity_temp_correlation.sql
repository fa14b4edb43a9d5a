-- uses: exact_readings
SELECT city, hour, avg_temp, round(100 * total / readings) / 100 AS avg_humidity,
       ['Low Humidity', 'Moderate Humidity', 'High Humidity'][
           1 + len(list_filter([50, 80], lambda border: total >= border * readings))
       ] AS humidity_category
FROM (
    SELECT city, hour, round(sum(temp_units) / (count(*) * 1e7)) / 100 AS avg_temp,
           sum(humidity) AS total, count(humidity) AS readings
    FROM exact_readings
    GROUP BY ALL
)
