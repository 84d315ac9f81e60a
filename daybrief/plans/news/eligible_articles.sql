-- uses: keyword_matches, listed_articles
-- Each subscription's English articles that match one of its keywords and one of its domains.
SELECT report_id, article_id, keywords, host, url, split_part(url, '?', 1) AS url_key, published_at,
       (published_at AT TIME ZONE 'UTC')::DATE AS published_on
FROM keyword_matches
JOIN (SELECT DISTINCT report_id, article_id, host FROM listed_articles) USING (report_id, article_id)
JOIN subscriptions USING (report_id)
JOIN articles USING (article_id)
WHERE language = 'en'
