-- uses: listed_articles
SELECT report_id, host, arg_max(domain, length(domain)) AS domain, count(DISTINCT article_id) AS n_articles
FROM listed_articles
GROUP BY report_id, host
