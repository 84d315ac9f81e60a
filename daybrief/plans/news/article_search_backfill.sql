-- uses: eligible_articles, history_days
WITH page AS (
    SELECT *, row_number() OVER (PARTITION BY report_id, report_date ORDER BY published_at DESC, article_id) AS place
    FROM eligible_articles JOIN history_days ON published_at BETWEEN run_time - INTERVAL 24 HOURS AND run_time
    QUALIFY place <= 40
), kept AS (
    SELECT * FROM page QUALIFY place = min(place) OVER (PARTITION BY report_id, report_date, url_key)
)
SELECT report_id, report_date,
       row_number() OVER (PARTITION BY report_id, report_date ORDER BY place)::INTEGER AS position,
       article_id, url_key,
       min(report_date) OVER (PARTITION BY report_id, url_key) AS first_date, first_date < report_date AS repeated
FROM kept
