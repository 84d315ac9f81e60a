-- uses: flat_events
SELECT site_id, country, count(DISTINCT user_pseudo_id) AS users, count(*) AS session_starts,
       count(*) - count(user_pseudo_id) AS anonymous_starts
FROM flat_events
WHERE event_name = 'session_start'
GROUP BY site_id, country
