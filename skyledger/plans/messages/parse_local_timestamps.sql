-- DuckDB gives a repeated local time its later instant, so the hour before is taken if it shows the same time.
-- uses: checked_messages
WITH located AS (
    SELECT topic_partition, topic_offset, list_transform([1, 2], lambda field: CASE
        WHEN regexp_matches(texts[6 + field], 'T.*[Z+-]') THEN moments[field]
        WHEN timezone('Europe/Berlin', timezone('Europe/Berlin', timezone('UTC', moments[field])) - INTERVAL 1 HOUR)
             = timezone('UTC', moments[field])
            THEN timezone('Europe/Berlin', timezone('UTC', moments[field])) - INTERVAL 1 HOUR
        ELSE timezone('Europe/Berlin', timezone('UTC', moments[field]))
    END) AS instants
    FROM checked_messages
    WHERE reason IS NULL
)
SELECT topic_partition, topic_offset, instants[1] AS api_timestamp, instants[2] AS ingestion_timestamp,
       strftime(timezone('UTC', instants[1]), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS api_iso
FROM located
