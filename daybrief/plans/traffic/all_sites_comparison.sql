-- uses: labelled_events, run_periods
SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY value_now DESC, label NULLS LAST)::INTEGER AS rank,
       label, value_now, value_prev,
       round_even((value_now - value_prev) / greatest(value_prev, 1) * 100 * 10, 0) / 10 + 0.0 AS change,
       n_sites
FROM (
    SELECT metric, label, count(DISTINCT site_id) FILTER (period = 'recent') AS n_sites,
           if(metric = 'countries', count(DISTINCT user_pseudo_id) FILTER (period = 'recent'),
              count(*) FILTER (period = 'recent')) AS value_now,
           if(metric = 'countries', count(DISTINCT user_pseudo_id) FILTER (period = 'previous'),
              count(*) FILTER (period = 'previous')) AS value_prev
    FROM labelled_events JOIN run_periods ON event_date BETWEEN first_day AND last_day
    GROUP BY metric, label
)
QUALIFY rank <= 5
