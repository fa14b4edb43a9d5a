-- Landing and reading back loses nothing.
SELECT * FROM api_responses
