-- uses: checked_responses
SELECT response_id, city, status_code, body, fetched_at FROM checked_responses WHERE reason IS NULL
