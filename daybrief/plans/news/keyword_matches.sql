-- uses: clean_keywords
WITH candidates AS MATERIALIZED (
    SELECT article_id, keyword, field
    FROM (SELECT article_id, lower(unnest([title, description, content])) AS field FROM articles)
    JOIN (SELECT DISTINCT keyword FROM clean_keywords) ON contains(field, keyword)
), found AS MATERIALIZED (
    SELECT DISTINCT article_id, keyword
    FROM candidates
    -- The fixed pattern settles most candidates, so few need a pattern of their own.
    WHERE if(regexp_matches(replace(field, keyword, 'K'), '(^|[^\pL\pM\p{Nd}_])K($|[^\pL\pM\p{Nd}_])'), true,
             regexp_matches(field, '(^|[^\pL\pM\p{Nd}_])' || regexp_escape(keyword) || '($|[^\pL\pM\p{Nd}_])'))
)
SELECT report_id, article_id, list(keyword ORDER BY keyword) AS keywords
FROM found JOIN clean_keywords USING (keyword)
GROUP BY report_id, article_id
