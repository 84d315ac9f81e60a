-- Each report's distinct keywords, trimmed and lower-cased.
SELECT DISTINCT report_id,
       lower(regexp_extract(keyword, '(?s)[^\t-\r\x1c-\x1f\x85\pZ](.*[^\t-\r\x1c-\x1f\x85\pZ])?')) AS keyword
FROM watch_keywords
WHERE regexp_matches(keyword, '[^\t-\r\x1c-\x1f\x85\pZ]')
