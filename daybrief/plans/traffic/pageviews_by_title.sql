-- uses: flat_events
SELECT site_id, page_title, count(*) AS views, min(event_date) AS first_date, max(event_date) AS last_date
FROM flat_events
WHERE event_name = 'page_view'
GROUP BY site_id, page_title
