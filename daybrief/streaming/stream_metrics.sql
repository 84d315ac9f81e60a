-- uses: labelled_events
SELECT site_id, window_start, window_start + INTERVAL 96 HOURS AS window_end, metric, label,
       if(metric = 'countries', count(DISTINCT user_pseudo_id), count(*)) AS value
FROM (
    SELECT *, (date_trunc('day', event_ts AT TIME ZONE 'UTC') - to_days(unnest([0, 1, 2, 3]))) AT TIME ZONE 'UTC'
               AS window_start
    FROM labelled_events
    WHERE NOT is_late
)
GROUP BY site_id, window_start, metric, label
