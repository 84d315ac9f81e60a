-- uses: parsed_responses
WITH listed AS (
    SELECT response_id, report_id, generate_subscripts(entries, 1)::INTEGER AS position, unnest(entries) AS entry
    FROM parsed_responses
    WHERE is_good
), decoded AS (
    SELECT *, [if(json_type(field) = 'VARCHAR', json_extract_string(field, '$'), NULL)
               FOR field IN json_extract(entry, ['url', 'title', 'description', 'content', 'language', 'publishedAt'])]
               AS texts
    FROM listed
)
SELECT response_id, position, report_id, texts[1] AS url, texts[2] AS title, texts[3] AS description,
       texts[4] AS content, texts[5] AS language,
       CASE WHEN regexp_full_match(texts[6], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast(texts[6] AS TIMESTAMPTZ) END AS published_at
FROM decoded
WHERE texts[1] <> ''
