WITH split AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, ''))
    ) AS texts
    FROM export_lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){9}')
), converted AS (
    SELECT *,
           list_transform([texts[2], texts[6]], lambda number: if(
               regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND isfinite(try_cast(number AS DOUBLE)), try_cast(number AS DOUBLE), NULL
           )) AS numbers,
           try_cast(regexp_extract(texts[3], '^([+-]?\d+)(\.0+)?$', 1) AS BIGINT) AS humidity,
           list_transform(texts[7:9], lambda moment: try_cast(
               regexp_extract(moment, '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?) UTC$', 1) || 'Z' AS TIMESTAMPTZ
           )) AS moments
    FROM split
)
SELECT file_name, line_no, texts[1] AS city, numbers[1] AS temperature, humidity, texts[4] AS weather_main,
       texts[5] AS weather_description, numbers[2] AS wind_speed, moments[1] AS api_timestamp,
       moments[2] AS ingestion_timestamp, moments[3] AS processing_timestamp
FROM converted
WHERE numbers[1] IS NOT NULL AND (texts[3] IS NULL) = (humidity IS NULL) AND (texts[6] IS NULL) = (numbers[2] IS NULL)
      AND list_count(texts[7:9]) = list_count(moments)
