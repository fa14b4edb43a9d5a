-- uses: checked_responses, checked_messages
SELECT response_id, poll.city, fetched_at, count(broker_timestamp) AS deliveries, min(broker_timestamp) AS delivered_at
FROM checked_responses AS poll
LEFT JOIN checked_messages AS message
    ON message.city = poll.city AND ingestion_timestamp = fetched_at
       AND broker_timestamp BETWEEN fetched_at AND fetched_at + INTERVAL 10 MINUTES
WHERE poll.reason IS NULL
GROUP BY ALL
