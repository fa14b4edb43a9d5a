-- An export that is read back equals the table.
SELECT * FROM raw_weather
