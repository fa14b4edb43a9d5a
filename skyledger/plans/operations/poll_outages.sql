-- Counted from the end, the number of successes is the same for an outage and the success that ends it.
-- uses: checked_responses
SELECT city, first(response_id ORDER BY fetched_at, response_id) AS first_response_id, min(fetched_at) AS started_at,
       max(fetched_at) FILTER (reason IS NOT NULL) AS ended_at, count(reason) AS failed_polls,
       max(fetched_at) FILTER (reason IS NULL) AS recovered_at
FROM (
    SELECT *,
           count(*) FILTER (reason IS NULL)
               OVER (PARTITION BY city ORDER BY fetched_at DESC, response_id DESC) AS run
    FROM checked_responses
)
GROUP BY city, run
HAVING count(reason) >= 3
