-- Each report's distinct domains, trimmed and lower-cased.
SELECT DISTINCT report_id,
       lower(regexp_extract(domain, '(?s)[^\t-\r\x1c-\x1f\x85\pZ](.*[^\t-\r\x1c-\x1f\x85\pZ])?')) AS domain
FROM watch_domains
WHERE regexp_matches(domain, '[^\t-\r\x1c-\x1f\x85\pZ]')
