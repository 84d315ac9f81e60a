-- uses: eligible_articles
WITH series AS (
    SELECT report_id, coalesce(addresses, 0) AS x, coalesce(starts, 0) AS y
    FROM (SELECT report_id, site_id, DATE '2024-01-01' + unnest(range(28))::INTEGER AS day FROM subscriptions)
    LEFT JOIN (
        SELECT report_id, published_on AS day, count(DISTINCT url_key) AS addresses FROM eligible_articles GROUP BY ALL
    ) USING (report_id, day)
    LEFT JOIN (
        SELECT site_id, event_date AS day, count(*) AS starts FROM web_events
        WHERE event_name = 'session_start' GROUP BY ALL
    ) USING (site_id, day)
)
SELECT report_id, sum(x)::BIGINT AS total_coverage, sum(y)::BIGINT AS total_sessions,
       CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL
            WHEN 28 * sum(x * y) = sum(x) * sum(y) THEN 0
            ELSE corr(x, y) END AS correlation
FROM series
GROUP BY report_id
