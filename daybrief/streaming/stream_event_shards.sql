SELECT site_id, event_date, count(*) AS n_events, count(DISTINCT user_pseudo_id) AS n_users,
       max(received_at) AS last_received
FROM web_events
GROUP BY site_id, event_date
