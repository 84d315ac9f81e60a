SELECT site_id, strftime(event_date, '%Y%m%d') AS shard, count(*) AS n_events,
       count(*) FILTER (event_name = 'page_view') AS n_page_views,
       count(*) FILTER (event_name = 'session_start') AS n_session_starts,
       count(DISTINCT user_pseudo_id) AS n_users,
       sum(coalesce(len(event_params), 0))::BIGINT AS n_params
FROM web_events
WHERE event_date BETWEEN DATE '2024-01-23' AND DATE '2024-01-29'
GROUP BY site_id, event_date
