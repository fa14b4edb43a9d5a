-- uses: latest_ingested
SELECT 'table' AS export_name, * FROM raw_weather
UNION ALL
SELECT 'query', * FROM latest_ingested
