SELECT * EXCLUDE (lead_micros) REPLACE (
    api_timestamp - to_hours(shift_hours) AS api_timestamp,
    ingestion_timestamp - to_hours(shift_hours) AS ingestion_timestamp
)
FROM (
    SELECT *, epoch_us(ingestion_timestamp) - epoch_us(processing_timestamp) AS lead_micros,
           if(lead_micros BETWEEN 1.8e9 AND 14 * 3.6e9, round(lead_micros / 3.6e9), 0)::INTEGER AS shift_hours
    FROM raw_weather
)
