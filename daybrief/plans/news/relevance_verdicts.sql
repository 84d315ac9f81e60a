SELECT report_id, article_id, reply_id, replied_at,
       regexp_extract(reply, '(?s)[^\t-\r\x1c-\x1f\x85\pZ](.*[^\t-\r\x1c-\x1f\x85\pZ])?') AS summary,
       lower(summary) NOT IN ('not relevant', 'not relevant.') AS relevant,
       lower(summary) <> 'not relevant' AS relevant_strict,
       count(*) OVER pair AS n_answers
FROM model_replies
WHERE reply IS NOT NULL
WINDOW pair AS (PARTITION BY report_id, article_id)
QUALIFY reply_id = max(reply_id) OVER pair
