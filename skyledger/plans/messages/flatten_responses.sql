-- A value's JSON text casts to a number only if it has no quotes.
-- uses: checked_responses
SELECT response_id, city, numbers[1] AS temperature,
       try_cast(regexp_extract((answer -> '$.main.humidity')::VARCHAR, '^-?\d+$') AS BIGINT) AS humidity,
       texts[1] AS weather_main, texts[2] AS weather_description, numbers[2] AS wind_speed,
       to_timestamp(if(numbers[3] BETWEEN -62135596800 AND 253402300799, nullif(numbers[3], 0), NULL)) AS api_timestamp,
       fetched_at AS ingestion_timestamp
FROM (
    SELECT *,
           list_transform(
               json_extract(answer, ['$.main.temp', '$.wind.speed', '$.dt']),
               lambda found: if(isfinite(try_cast(found::VARCHAR AS DOUBLE)), try_cast(found::VARCHAR AS DOUBLE), NULL)
           ) AS numbers,
           list_transform(
               json_extract(answer, ['$.weather[0].main', '$.weather[0].description']),
               lambda found: if(json_type(found) = 'VARCHAR', found ->> '$', NULL)
           ) AS texts
    FROM checked_responses
    WHERE reason IS NULL
)
