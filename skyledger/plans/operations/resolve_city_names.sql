SELECT polled.city, readings,
       CASE WHEN bool_or(cities.city = polled.city) THEN polled.city
            WHEN count(cities.city) = 1 THEN min(cities.city) END
           AS listed_city,
       CASE
           WHEN bool_or(cities.city = polled.city) THEN 'exact'
           WHEN count(cities.city) = 0 THEN 'unlisted'
           WHEN count(cities.city) = 1 THEN 'variant'
           ELSE 'ambiguous'
       END AS "match"
FROM (SELECT city, count(*) AS readings FROM raw_weather WHERE city IS NOT NULL GROUP BY city) AS polled
LEFT JOIN cities ON lower(nfc_normalize(trim(cities.city, ' '))) = lower(nfc_normalize(trim(polled.city, ' ')))
GROUP BY polled.city, readings
