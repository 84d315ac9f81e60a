-- uses: daily_label_changes
SELECT site_id, metric, if(delta > 0, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY site_id, metric, delta > 0 ORDER BY abs(delta) DESC, label NULLS LAST)::INTEGER
           AS rank,
       label, value_now, value_prev, delta, change
FROM (SELECT * EXCLUDE (rank), value_now - value_prev AS delta FROM daily_label_changes)
WHERE report_date = DATE '2024-01-29' AND delta <> 0
QUALIFY rank <= 5
