-- uses: city_pair_correlation
WITH RECURSIVE linked AS MATERIALIZED (
    SELECT unnest([city_a, city_b]) AS city, unnest([city_b, city_a]) AS neighbour
    FROM city_pair_correlation
    WHERE correlation >= 0.9
), reach AS (
    SELECT city, city AS reached FROM cities
    UNION
    SELECT reach.city, neighbour FROM reach JOIN linked ON linked.city = reached
)
SELECT city, min(reached) AS zone, count(*) AS zone_size, coalesce(max(degree), 0) AS links
FROM reach
LEFT JOIN (SELECT city, count(*) AS degree FROM linked GROUP BY city) USING (city)
GROUP BY city
