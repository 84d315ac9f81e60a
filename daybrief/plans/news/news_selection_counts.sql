-- uses: listed_articles, eligible_articles, article_summaries
WITH recent AS (
    SELECT article_id FROM articles
    WHERE language = 'en'
      AND published_at BETWEEN TIMESTAMPTZ '2024-01-28 08:00:00+00' AND TIMESTAMPTZ '2024-01-29 08:00:00+00'
)
SELECT report_id, (SELECT count(*) FROM recent) AS n_recent,
       (SELECT count(DISTINCT article_id) FROM listed_articles NATURAL JOIN recent WHERE report_id = s.report_id)
           AS n_domain,
       (SELECT count(*) FROM eligible_articles NATURAL JOIN recent WHERE report_id = s.report_id) AS n_keyword,
       (SELECT least(count(*), 40) FROM eligible_articles NATURAL JOIN recent WHERE report_id = s.report_id)
           AS n_limited,
       (SELECT count(*) FROM article_summaries WHERE report_id = s.report_id) AS n_unique,
       (SELECT count(*) FROM article_summaries WHERE report_id = s.report_id AND relevant) AS n_relevant
FROM subscriptions AS s
