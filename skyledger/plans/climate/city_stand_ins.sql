-- uses: hourly_means
WITH regional AS (SELECT * FROM hourly_means JOIN cities USING (city))
SELECT a.city, a.region,
       row_number() OVER (PARTITION BY a.city ORDER BY round(corr(a.avg_temp, b.avg_temp), 9) DESC, b.city)::INT
           AS stand_in_rank,
       b.city AS stand_in, count(*) AS shared_hours, corr(a.avg_temp, b.avg_temp) AS correlation,
       avg(a.avg_temp - b.avg_temp) AS mean_difference
FROM regional AS a
JOIN regional AS b ON a.region = b.region AND a.hour = b.hour AND a.city != b.city
GROUP BY a.region, a.city, b.city
HAVING count(*) >= 24 AND least(var_pop(a.avg_temp), var_pop(b.avg_temp)) >= 1e-9
QUALIFY stand_in_rank <= 3
