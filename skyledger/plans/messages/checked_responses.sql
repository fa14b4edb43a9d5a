-- Every response with its body, if that is a JSON object, and the reason why the poll failed.
SELECT *,
       CASE
           WHEN status_code IS NULL THEN 'no_response'
           WHEN answer IS NULL THEN 'bad_payload'
           WHEN status_code <> 200 THEN 'http_error'
           WHEN json_type(answer, '$.main') IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
       END AS reason
FROM (
    SELECT *, if(
        try(json_type(body)) = 'OBJECT'
        AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]'),
        body, NULL
    ) AS answer
    FROM api_responses
)
