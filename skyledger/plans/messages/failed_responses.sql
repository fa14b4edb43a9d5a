-- uses: checked_responses
SELECT response_id, city, status_code, reason,
       if(reason = 'http_error', coalesce(answer ->> '$.message', 'Unknown error'), NULL) AS message
FROM checked_responses
WHERE reason IS NOT NULL
