-- uses: exact_readings
WITH ranked AS (
    SELECT day, city, sum(temp_units) / (count(*) * 1e9) AS avg_temp,
           rank() OVER (PARTITION BY day ORDER BY sum(temp_units) * 1000000000 // count(*) DESC) AS rank_hottest
    FROM (SELECT *, (api_timestamp AT TIME ZONE 'UTC')::DATE AS day FROM exact_readings)
    WHERE city IS NOT NULL AND day IS NOT NULL
    GROUP BY day, city
)
SELECT today.*, yesterday.rank_hottest AS previous_rank, yesterday.rank_hottest - today.rank_hottest AS places_gained
FROM ranked AS today
LEFT JOIN ranked AS yesterday ON yesterday.city = today.city AND yesterday.day = today.day - 1
