-- uses: feed_ingest, article_search_backfill
WITH chosen AS (
    SELECT report_id, fetched_at::DATE AS report_date, last(response_id ORDER BY fetched_at, response_id) AS response_id
    FROM parsed_responses SEMI JOIN subscriptions USING (report_id) WHERE is_good GROUP BY ALL
), fetched AS (
    SELECT report_id, report_date, split_part(url, '?', 1) AS url_key, min(position) AS feed_position
    FROM chosen JOIN feed_ingest USING (report_id, response_id) GROUP BY ALL
), searched AS (
    SELECT report_id, report_date, url_key, position AS search_position
    FROM article_search_backfill SEMI JOIN chosen USING (report_id, report_date)
), compared AS (
    SELECT *, report_date::TIMESTAMPTZ + INTERVAL 8 HOURS AS run_time
    FROM fetched FULL JOIN searched USING (report_id, report_date, url_key)
)
SELECT report_id, report_date, url_key, feed_position, search_position,
       CASE WHEN feed_position IS NULL THEN 'search_only'
            WHEN search_position IS NOT NULL THEN 'both'
            WHEN url_key NOT IN (SELECT split_part(url, '?', 1) FROM articles WHERE url IS NOT NULL) THEN 'not_indexed'
            WHEN count(article_id) = 0 THEN 'ineligible'
            WHEN bool_or(published_at BETWEEN run_time - INTERVAL 24 HOURS AND run_time) THEN 'over_limit'
            ELSE 'out_of_range' END AS outcome
FROM compared LEFT JOIN eligible_articles USING (report_id, url_key)
GROUP BY report_id, report_date, url_key, feed_position, search_position
