-- uses: article_search_backfill, theme_patterns
-- The selected articles of a run on each day, judged and summarised by the offline rule.
WITH selected AS (
    SELECT report_id, report_date, position, article_id, url, title,
           coalesce(nullif(description, ''), content, '') AS text
    FROM article_search_backfill JOIN articles USING (article_id)
), themed AS (
    SELECT DISTINCT report_id, article_id, true AS found
    FROM (SELECT report_id, article_id, lower(unnest([title, text])) AS field FROM selected)
    JOIN theme_patterns USING (report_id)
    WHERE CASE WHEN NOT contains(coalesce(field, ''), theme) THEN false
               WHEN regexp_matches(replace(field, theme, 'K'), '(^|[^\pL\pM\p{Nd}_])K($|[^\pL\pM\p{Nd}_])') THEN true
               ELSE regexp_matches(field, pattern) END
)
SELECT selected.*, coalesce(found, false) AS relevant,
       regexp_extract(text, '(?s)[^\t-\r\x1c-\x1f\x85\pZ](.*[^\t-\r\x1c-\x1f\x85\pZ])?') AS whole,
       regexp_extract(whole, '(?s)^(.*?[.!?][\t-\r\x1c-\x1f\x85\pZ].*?[.!?])[\t-\r\x1c-\x1f\x85\pZ]', 1) AS opening,
       if(relevant, coalesce(nullif(opening, ''), whole), 'Not relevant.') AS summary
FROM selected LEFT JOIN themed USING (report_id, article_id)
