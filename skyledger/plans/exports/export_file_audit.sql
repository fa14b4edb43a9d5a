-- uses: read_exported_csv
SELECT file_name, count(*) AS lines, count(temperature) AS good, count(*) FILTER (is_skipped) AS skipped,
       count(*) FILTER (temperature IS NULL AND NOT is_skipped) AS damaged,
       min(processing_timestamp) AS first_processed, max(processing_timestamp) AS last_processed,
       arg_max(temperature IS NULL AND NOT is_skipped, line_no) AS ends_damaged
FROM (
    SELECT *, line IN ('', 'city,temperature,humidity,weather_main,weather_description,wind_speed,api_timestamp,'
                           || 'ingestion_timestamp,processing_timestamp') AS is_skipped
    FROM export_lines
)
LEFT JOIN read_exported_csv USING (file_name, line_no)
GROUP BY file_name
