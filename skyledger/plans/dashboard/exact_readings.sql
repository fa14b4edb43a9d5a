-- The landing table with its UTC hour, and with readings in whole billionths, which add up exactly.
SELECT *,
       date_trunc('hour', api_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       (temperature::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS temp_units,
       (wind_speed::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS wind_units
FROM raw_weather
