-- uses: labelled_events
SELECT site_id, metric, label, value_now, value_prev,
       round_even((value_now - value_prev) / greatest(value_prev, 1) * 100 * 10, 0) / 10 + 0.0 AS change,
       CASE WHEN only_recent THEN 'new' WHEN any_recent THEN 'both' ELSE 'gone' END AS presence
FROM (
    SELECT site_id, metric, label, bool_and(is_recent) AS only_recent, bool_or(is_recent) AS any_recent,
           if(metric = 'countries', count(DISTINCT user_pseudo_id) FILTER (is_recent),
              count(*) FILTER (is_recent)) AS value_now,
           if(metric = 'countries', count(DISTINCT user_pseudo_id) FILTER (NOT is_recent),
              count(*) FILTER (NOT is_recent)) AS value_prev
    FROM (SELECT *, event_date >= DATE '2024-01-26' AS is_recent FROM labelled_events)
    WHERE event_date BETWEEN DATE '2024-01-23' AND DATE '2024-01-28'
    GROUP BY site_id, metric, label
)
