-- uses: clean_domains
-- Each article with every report and domain entry that admits its host.
WITH hosted AS (
    SELECT article_id,
           lower(split_part(split_part(regexp_extract(url, '^[A-Za-z]+://([^/?#]*)', 1), '@', -1), ':', 1)) AS host
    FROM articles
), admitted AS (
    SELECT host, domain
    FROM (SELECT DISTINCT host FROM hosted)
    JOIN (SELECT DISTINCT domain FROM clean_domains) ON ends_with('.' || host, '.' || domain)
)
SELECT report_id, article_id, host, domain
FROM hosted JOIN admitted USING (host) JOIN clean_domains USING (domain)
