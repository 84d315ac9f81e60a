-- uses: labelled_events, history_days
-- Every label's two period values and their change, for a run on each day, ranked but not limited.
SELECT site_id, report_date, metric,
       row_number() OVER (PARTITION BY site_id, report_date, metric ORDER BY value_now DESC, label NULLS LAST)::INTEGER
           AS rank,
       label, value_now, value_prev,
       round_even((value_now - value_prev) / greatest(value_prev, 1) * 100 * 10, 0) / 10 + 0.0 AS change
FROM (
    SELECT site_id, report_date, metric, label,
           if(metric = 'countries', count(DISTINCT user_pseudo_id) FILTER (event_date >= report_date - 3),
              count(*) FILTER (event_date >= report_date - 3)) AS value_now,
           if(metric = 'countries', count(DISTINCT user_pseudo_id) FILTER (event_date <= report_date - 3),
              count(*) FILTER (event_date <= report_date - 3)) AS value_prev
    FROM labelled_events JOIN history_days ON event_date BETWEEN report_date - 6 AND report_date
    GROUP BY site_id, report_date, metric, label
)
