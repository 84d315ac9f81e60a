-- uses: period_events
SELECT site_id, period,
       row_number() OVER (PARTITION BY site_id, period ORDER BY metric, value DESC, label NULLS LAST)::INTEGER
           AS position,
       metric, label, value
FROM (
    SELECT site_id, period, 'pageviews' AS metric, page_title AS label, count(*) AS value
    FROM period_events WHERE event_name = 'page_view' GROUP BY site_id, period, page_title
    UNION ALL
    SELECT site_id, period, 'countries', country, count(DISTINCT user_pseudo_id)
    FROM period_events WHERE event_name = 'session_start' GROUP BY site_id, period, country
    UNION ALL
    SELECT site_id, period, 'sources', source || ' / ' || medium, count(*)
    FROM period_events WHERE event_name = 'session_start' GROUP BY site_id, period, source, medium
)
