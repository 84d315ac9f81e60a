-- uses: clean_keywords, eligible_articles, relevance_verdicts
SELECT report_id, keyword, count(article_id) AS n_articles, count(*) FILTER (len(keywords) = 1) AS n_sole,
       count(relevant) AS n_judged, count(*) FILTER (relevant) AS n_relevant,
       n_relevant / nullif(n_judged, 0) AS relevant_share
FROM clean_keywords
JOIN subscriptions USING (report_id)
LEFT JOIN (SELECT *, unnest(keywords) AS keyword FROM eligible_articles) USING (report_id, keyword)
LEFT JOIN relevance_verdicts USING (report_id, article_id)
GROUP BY report_id, keyword
