-- Each report's usable themes, with a pattern that finds the theme as a whole phrase.
SELECT report_id, theme, '(^|[^\pL\pM\p{Nd}_])' || regexp_escape(theme) || '($|[^\pL\pM\p{Nd}_])' AS pattern
FROM (
    SELECT report_id,
           lower(regexp_extract(unnest(themes), '(?s)[^\t-\r\x1c-\x1f\x85\pZ](.*[^\t-\r\x1c-\x1f\x85\pZ])?')) AS theme
    FROM subscriptions
)
WHERE theme <> ''
