-- Each response with its body as `answer` if that is a JSON object, and its list of entries.
SELECT response_id, report_id, fetched_at, answer,
       coalesce(json_extract_string(answer, '$.status') = 'ok', false) AS is_good,
       json_extract(answer, '$.articles[*]') AS entries
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS answer
    FROM feed_responses
)
