-- uses: labelled_events
SELECT site_id, metric, label,
       if(metric = 'countries', count(DISTINCT user_pseudo_id) FILTER (had_arrived),
          count(*) FILTER (had_arrived)) AS value_sent,
       if(metric = 'countries', count(DISTINCT user_pseudo_id) FILTER (had_arrived OR had_happened),
          count(*) FILTER (had_arrived OR had_happened)) AS value_final
FROM (
    SELECT *, received_at <= TIMESTAMPTZ '2024-01-29 08:00:00+00' AS had_arrived,
           event_ts <= TIMESTAMPTZ '2024-01-29 08:00:00+00' AS had_happened
    FROM labelled_events
)
WHERE event_date BETWEEN DATE '2024-01-26' AND DATE '2024-01-29'
GROUP BY site_id, metric, label
HAVING value_sent <> value_final
