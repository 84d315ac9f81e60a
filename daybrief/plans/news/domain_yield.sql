-- uses: clean_domains, listed_articles, eligible_articles
WITH entries AS (
    SELECT report_id, domain, regexp_full_match(domain, '[a-z0-9-]+(\.[a-z0-9-]+)+') AS well_formed,
           EXISTS (
               SELECT 1 FROM clean_domains AS other
               WHERE other.report_id = own.report_id AND ends_with(own.domain, '.' || other.domain)
           ) AS redundant
    FROM clean_domains AS own JOIN subscriptions USING (report_id)
)
SELECT report_id, domain, well_formed, redundant, count(article_id) AS n_articles, count(url) AS n_eligible,
       max(published_at) AS last_published
FROM entries
LEFT JOIN listed_articles USING (report_id, domain)
LEFT JOIN eligible_articles USING (report_id, article_id)
GROUP BY report_id, domain, well_formed, redundant
