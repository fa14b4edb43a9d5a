-- uses: hourly_means
SELECT *, 100 * points / sum(points) OVER () AS percentage
FROM (
    SELECT 2 * floor(avg_temp / 2)::BIGINT AS temp_from, 5 * floor(avg_humidity / 5)::BIGINT AS humidity_from,
           count(*) AS points, count(DISTINCT city) AS cities
    FROM hourly_means
    WHERE avg_humidity IS NOT NULL
    GROUP BY ALL
)
