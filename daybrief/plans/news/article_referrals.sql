-- uses: eligible_articles
WITH starts AS (
    SELECT row_number() OVER () AS event_id, site_id, event_ts, user_pseudo_id,
           regexp_replace(lower(traffic_source.source), '^(www|m)\.', '') AS outlet
    FROM web_events
    WHERE event_name = 'session_start'
), credits AS (
    SELECT report_id, article_id, outlet, user_pseudo_id
    FROM starts
    JOIN subscriptions USING (site_id)
    JOIN (SELECT *, regexp_replace(host, '^(www|m)\.', '') AS outlet FROM eligible_articles) USING (report_id, outlet)
    WHERE published_at BETWEEN event_ts - INTERVAL 72 HOURS AND event_ts
    QUALIFY row_number() OVER (PARTITION BY report_id, event_id ORDER BY published_at DESC, article_id) = 1
)
SELECT report_id, article_id, outlet, count(*) AS sessions, count(DISTINCT user_pseudo_id) AS users
FROM credits
GROUP BY report_id, article_id, outlet
