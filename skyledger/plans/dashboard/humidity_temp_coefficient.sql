-- uses: hourly_means
SELECT city, hours, if(defined, r, NULL) AS correlation, if(defined, b, NULL) AS slope,
       if(defined, a, NULL) AS intercept
FROM (
    SELECT city, count(*) AS hours,
           count(*) >= 3 AND least(var_pop(avg_temp), var_pop(avg_humidity)) >= 1e-9 AS defined,
           corr(avg_humidity, avg_temp) AS r, regr_slope(avg_humidity, avg_temp) AS b,
           regr_intercept(avg_humidity, avg_temp) AS a
    FROM hourly_means
    WHERE avg_humidity IS NOT NULL
    GROUP BY ALL
)
