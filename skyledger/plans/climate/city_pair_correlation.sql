-- uses: hourly_means
WITH regional AS (SELECT * FROM hourly_means JOIN cities USING (city))
SELECT a.region, a.city AS city_a, b.city AS city_b, count(*) AS shared_hours,
       if(least(var_pop(a.avg_temp), var_pop(b.avg_temp)) >= 1e-9, corr(a.avg_temp, b.avg_temp), NULL) AS correlation,
       avg(abs(a.avg_temp - b.avg_temp)) AS mean_abs_difference
FROM regional AS a
JOIN regional AS b ON a.region = b.region AND a.hour = b.hour AND a.city < b.city
GROUP BY a.region, a.city, b.city
HAVING count(*) >= 24
