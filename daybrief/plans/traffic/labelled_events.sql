-- uses: flat_events
-- Each event once for every metric that counts it.
SELECT 'pageviews' AS metric, page_title AS label, * FROM flat_events WHERE event_name = 'page_view'
UNION ALL
SELECT 'countries', country, * FROM flat_events WHERE event_name = 'session_start'
UNION ALL
SELECT 'sources', source || ' / ' || medium, * FROM flat_events WHERE event_name = 'session_start'
