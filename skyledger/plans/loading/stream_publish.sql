-- uses: flatten_responses
SELECT * EXCLUDE (response_id) FROM flatten_responses
