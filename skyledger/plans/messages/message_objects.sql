-- Each message's text and, if that is a JSON object, its members in written order.
-- DuckDB also reads NaN, Infinity and trailing commas, so those are looked for outside the strings.
SELECT *, json_keys(body) AS key_names, json_extract(body, '$.*') AS members
FROM (
    SELECT *, if(
        try(json_type(raw_text)) = 'OBJECT'
        AND NOT regexp_matches(regexp_replace(raw_text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]'),
        raw_text, NULL
    ) AS body
    FROM (SELECT *, try(decode(value)) AS raw_text FROM topic_messages)
)
