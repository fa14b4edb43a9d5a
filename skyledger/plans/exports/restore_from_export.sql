-- uses: read_exported_csv
SELECT (processing_timestamp AT TIME ZONE 'UTC')::DATE AS day, count(*) FILTER (NOT inserted) AS rows_before,
       count(*) FILTER (inserted) AS rows_inserted, count(*) AS rows_after
FROM (
    SELECT *, false AS inserted FROM raw_weather
    UNION ALL
    SELECT *, true FROM (SELECT * EXCLUDE (file_name, line_no) FROM read_exported_csv EXCEPT SELECT * FROM raw_weather)
)
GROUP BY ALL
