-- uses: flat_events
SELECT site_id, source, medium, source || ' / ' || medium AS label, count(*) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share
FROM flat_events
WHERE event_name = 'session_start'
GROUP BY site_id, source, medium
