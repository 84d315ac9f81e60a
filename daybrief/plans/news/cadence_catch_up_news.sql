-- uses: eligible_articles, due_on_run_date
WITH page AS (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY published_at DESC, article_id) AS place
    FROM eligible_articles JOIN due_on_run_date USING (report_id)
    WHERE published_at BETWEEN TIMESTAMPTZ '2024-01-29 08:00:00+00' - to_hours(24 * cadence_days)
                           AND TIMESTAMPTZ '2024-01-29 08:00:00+00'
    QUALIFY place <= 40
), kept AS (
    SELECT * FROM page QUALIFY place = min(place) OVER (PARTITION BY report_id, url_key)
)
SELECT report_id, row_number() OVER (PARTITION BY report_id ORDER BY place)::INTEGER AS position,
       cadence_days AS lookback_days, article_id, published_at,
       published_at < TIMESTAMPTZ '2024-01-28 08:00:00+00' AS beyond_one_day
FROM kept
