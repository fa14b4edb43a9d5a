-- uses: city_temperature_ranking, wind_analysis, hourly_temp_trend
-- uses: humidity_temp_correlation, weather_condition_summary
SELECT ranking.city, avg_temp, rank_hottest, wind_category, hours, humid_hours,
       weather_main AS top_main, weather_description AS top_description, percentage AS top_percentage
FROM city_temperature_ranking AS ranking
JOIN wind_analysis AS wind ON wind.city IS NOT DISTINCT FROM ranking.city
JOIN (SELECT city, count(*) AS hours FROM hourly_temp_trend GROUP BY ALL) AS trend
    ON trend.city IS NOT DISTINCT FROM ranking.city
JOIN (
    SELECT city, count(*) FILTER (humidity_category = 'High Humidity') AS humid_hours
    FROM humidity_temp_correlation
    GROUP BY ALL
) AS humid ON humid.city IS NOT DISTINCT FROM ranking.city
JOIN (
    SELECT * FROM weather_condition_summary
    QUALIFY row_number() OVER (
        PARTITION BY city ORDER BY occurrence_count DESC, weather_main NULLS FIRST, weather_description NULLS FIRST
    ) = 1
) AS commonest ON commonest.city IS NOT DISTINCT FROM ranking.city
