-- uses: parsed_responses, feed_ingest, theme_patterns
WITH selected AS (
    SELECT *, coalesce(nullif(description, ''), content, '') AS text
    FROM feed_ingest
    QUALIFY position = min(position) OVER (PARTITION BY response_id, split_part(url, '?', 1))
), themed AS (
    SELECT DISTINCT response_id, position, true AS found
    FROM (SELECT response_id, position, report_id, lower(unnest([title, text])) AS field FROM selected)
    JOIN theme_patterns USING (report_id)
    WHERE CASE WHEN NOT contains(coalesce(field, ''), theme) THEN false
               WHEN regexp_matches(replace(field, theme, 'K'), '(^|[^\pL\pM\p{Nd}_])K($|[^\pL\pM\p{Nd}_])') THEN true
               ELSE regexp_matches(field, pattern) END
), summaries AS (
    SELECT *, regexp_extract(text, '(?s)[^\t-\r\x1c-\x1f\x85\pZ](.*[^\t-\r\x1c-\x1f\x85\pZ])?') AS whole,
           regexp_extract(whole, '(?s)^(.*?[.!?][\t-\r\x1c-\x1f\x85\pZ].*?[.!?])[\t-\r\x1c-\x1f\x85\pZ]', 1) AS opening,
           if(found, coalesce(nullif(opening, ''), whole), 'Not relevant.') AS summary
    FROM selected LEFT JOIN themed USING (response_id, position)
), items AS (
    SELECT response_id, position, lower(summary) NOT IN ('not relevant', 'not relevant.') AS is_shown,
           [coalesce(part, '').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                .replace('"', '&quot;').replace('''', '&#x27;') FOR part IN [title, summary, url]] AS escaped,
           format('<b>{0}</b><br>{1}<br><a href=''{2}''>{2}</a><br><br>', escaped[1], escaped[2], escaped[3]) AS item
    FROM summaries
)
SELECT response_id, report_id, count(position) AS n_articles, count(*) FILTER (is_shown) AS n_items,
       coalesce(string_agg(item, '' ORDER BY position) FILTER (is_shown), 'No relevant news articles today.') AS digest
FROM parsed_responses LEFT JOIN items USING (response_id)
WHERE is_good
GROUP BY response_id, report_id
