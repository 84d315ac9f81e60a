-- uses: flat_events
SELECT site_id, event_date, count(*) AS n_events, count(*) - any_value(n_distinct) AS n_repeats,
       count(*) FILTER (event_name = 'page_view' AND page_title IS NULL) AS n_untitled,
       count(*) FILTER (event_name = 'session_start' AND user_pseudo_id IS NULL) AS n_no_user,
       count(*) FILTER (event_name = 'session_start' AND country IS NULL) AS n_no_country,
       count(*) FILTER (event_name = 'session_start' AND (source IS NULL OR medium IS NULL)) AS n_no_source,
       count(*) FILTER (is_late) AS n_late
FROM flat_events
JOIN (
    SELECT site_id, event_date, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM web_events) GROUP BY ALL
) USING (site_id, event_date)
GROUP BY site_id, event_date
