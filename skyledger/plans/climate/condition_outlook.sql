-- uses: hourly_conditions, condition_transitions
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT city, from_main, coalesce(to_main, from_main) AS to_main, coalesce(share, 1) AS chance
    FROM (SELECT DISTINCT city, weather_main AS from_main FROM hourly_conditions)
    LEFT JOIN condition_transitions USING (city, from_main)
), outlook AS (
    SELECT *, 1 AS hours FROM steps
    UNION ALL
    SELECT outlook.city, outlook.from_main, steps.to_main, sum(outlook.chance * steps.chance), hours + 1
    FROM outlook
    JOIN steps ON steps.city = outlook.city AND steps.from_main = outlook.to_main
    WHERE hours < 6
    GROUP BY ALL
)
SELECT city, from_main, to_main, chance AS probability FROM outlook WHERE hours = 6
