SELECT max_rows, source_rows, least(max_rows, source_rows) AS exported_rows, source_rows > max_rows AS truncated
FROM (SELECT unnest([1000000000, 1000])::BIGINT AS max_rows, count(*) AS source_rows FROM raw_weather)
