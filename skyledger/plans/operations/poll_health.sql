-- uses: checked_responses
SELECT city, count(*) AS polls, count(*) - count(reason) AS successes,
       count(*) FILTER (reason = 'no_response') AS no_responses,
       count(*) FILTER (reason = 'bad_payload') AS bad_payloads,
       count(*) FILTER (reason = 'http_error') AS http_errors,
       100 * successes / polls AS success_pct, max(fetched_at) FILTER (reason IS NULL) AS last_success_at
FROM checked_responses
GROUP BY city
