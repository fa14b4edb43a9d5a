-- uses: flatten_responses
SELECT city, round(sum(units) / (count(*) * 1e7)) / 100 AS avg_temp, round(min(units) / 1e7) / 100 AS min_temp,
       round(max(units) / 1e7) / 100 AS max_temp, round((max(units) - min(units)) / 1e7) / 100 AS temp_range,
       rank() OVER (ORDER BY sum(units) * 1000000000 // count(*) DESC) AS rank_hottest
FROM (SELECT city, (temperature::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS units FROM flatten_responses)
WHERE units IS NOT NULL
GROUP BY city
