-- uses: labelled_events
SELECT site_id, report_date, metric,
       row_number() OVER (PARTITION BY site_id, metric ORDER BY value_now DESC, label NULLS LAST)::INTEGER AS rank,
       label, value_now, value_prev,
       round_even((value_now - value_prev) / greatest(value_prev, 1) * 100 * 10, 0) / 10 + 0.0 AS change
FROM (
    SELECT site_id, report_date, metric, label,
           if(metric = 'countries', count(DISTINCT user_pseudo_id) FILTER (event_date >= report_date - 3),
              count(*) FILTER (event_date >= report_date - 3)) AS value_now,
           if(metric = 'countries', count(DISTINCT user_pseudo_id) FILTER (event_date <= report_date - 3),
              count(*) FILTER (event_date <= report_date - 3)) AS value_prev
    FROM labelled_events
    JOIN (SELECT site_id, max(event_date) AS report_date FROM web_events GROUP BY site_id) USING (site_id)
    WHERE event_date >= report_date - 6
    GROUP BY site_id, report_date, metric, label
)
QUALIFY rank <= 5
