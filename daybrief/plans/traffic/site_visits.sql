-- uses: flat_events
WITH moments AS (
    SELECT site_id, user_pseudo_id, event_ts,
           event_ts - INTERVAL 30 MINUTES
               > lag(event_ts) OVER (PARTITION BY site_id, user_pseudo_id ORDER BY event_ts) AS opens
    FROM (SELECT DISTINCT site_id, user_pseudo_id, event_ts FROM flat_events)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site_id, user_pseudo_id ORDER BY event_ts) AS visit FROM moments
)
SELECT site_id, user_pseudo_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS n_events,
       count(*) FILTER (event_name = 'page_view') AS n_page_views,
       count(*) FILTER (event_name = 'session_start') AS n_session_starts,
       first(page_title ORDER BY event_ts, page_title) FILTER (event_name = 'page_view') AS landing_title,
       first(page_title ORDER BY event_ts DESC, page_title) FILTER (event_name = 'page_view') AS exit_title,
       first(source || ' / ' || medium ORDER BY event_ts, source || ' / ' || medium)
           FILTER (event_name = 'session_start') AS source_label
FROM flat_events JOIN numbered USING (site_id, user_pseudo_id, event_ts)
GROUP BY site_id, user_pseudo_id, visit
