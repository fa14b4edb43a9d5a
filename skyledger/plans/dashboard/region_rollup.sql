SELECT CASE grouping(country_code, region) WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       day, country_code, region, count(*) AS readings, count(DISTINCT city) AS cities,
       avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp,
       avg(wind_speed) AS avg_wind_speed
FROM (SELECT *, (api_timestamp AT TIME ZONE 'UTC')::DATE AS day FROM raw_weather WHERE api_timestamp IS NOT NULL)
LEFT JOIN cities USING (city)
GROUP BY day, ROLLUP (country_code, region)
