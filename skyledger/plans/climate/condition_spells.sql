-- uses: measured
WITH marked AS (
    SELECT *, weather_main <> lag(weather_main) OVER in_order
              OR api_timestamp > lag(api_timestamp) OVER in_order + INTERVAL 2 HOURS AS starts
    FROM measured
    WHERE weather_main IS NOT NULL
    WINDOW in_order AS (PARTITION BY city ORDER BY api_timestamp)
)
SELECT city, min(api_timestamp) AS started_at, max(api_timestamp) AS ended_at, weather_main, count(*) AS measurements,
       lead(weather_main) OVER (PARTITION BY city ORDER BY spell) AS next_main
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY city ORDER BY api_timestamp) AS spell FROM marked)
GROUP BY city, spell, weather_main
