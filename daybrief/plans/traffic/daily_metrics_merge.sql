-- uses: labelled_events
SELECT site_id, event_date, metric, label, if(metric = 'countries', count(DISTINCT user_pseudo_id), count(*)) AS value
FROM labelled_events
GROUP BY site_id, event_date, metric, label
