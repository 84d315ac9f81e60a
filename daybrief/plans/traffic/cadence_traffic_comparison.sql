-- uses: labelled_events, due_on_run_date
SELECT report_id, period_days, metric,
       row_number() OVER (PARTITION BY report_id, metric ORDER BY value_now DESC, label NULLS LAST)::INTEGER AS rank,
       label, value_now, value_prev,
       round_even((value_now - value_prev) / greatest(value_prev, 1) * 100 * 10, 0) / 10 + 0.0 AS change
FROM (
    SELECT report_id, cadence_days AS period_days, metric, label,
           if(metric = 'countries', count(DISTINCT user_pseudo_id) FILTER (event_date >= report_date - cadence_days),
              count(*) FILTER (event_date >= report_date - cadence_days)) AS value_now,
           if(metric = 'countries', count(DISTINCT user_pseudo_id) FILTER (event_date < report_date - cadence_days),
              count(*) FILTER (event_date < report_date - cadence_days)) AS value_prev
    FROM labelled_events JOIN due_on_run_date USING (site_id)
    WHERE event_date BETWEEN report_date - 2 * cadence_days AND report_date - 1
    GROUP BY report_id, cadence_days, metric, label
)
QUALIFY rank <= 5
