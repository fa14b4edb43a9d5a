-- uses: accepted_messages
SELECT * EXCLUDE (topic_partition, topic_offset, broker_timestamp),
       if(broker_timestamp < TIMESTAMPTZ '2025-10-26 12:00:00+00',
          TIMESTAMPTZ '2025-10-28 00:00:00+00', TIMESTAMPTZ '2025-10-28 01:00:00+00') AS processing_timestamp
FROM accepted_messages
