WITH days AS (
    SELECT report_id,
           coalesce(upper(regexp_extract(cadence, '(?s)[^\t-\r\x1c-\x1f\x85\pZ](.*[^\t-\r\x1c-\x1f\x85\pZ])?')),
                    'DAILY') AS cadence,
           DATE '2024-01-16' + unnest(range(28))::INTEGER AS report_date
    FROM subscriptions LEFT JOIN cadence_settings USING (report_id)
), flagged AS (
    SELECT report_id, report_date, cadence,
           CASE cadence
               WHEN 'DAILY' THEN true
               WHEN 'WEEKLY' THEN isodow(report_date) = 1
               WHEN 'FORTNIGHTLY' THEN isodow(report_date) = 1 AND (DATE '2024-05-06' - report_date) // 7 % 2 = 0
               ELSE false
           END AS due
    FROM days
)
SELECT *, min(report_date) FILTER (due) OVER later_days AS next_due
FROM flagged
WINDOW later_days AS (PARTITION BY report_id ORDER BY report_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
QUALIFY report_date <= DATE '2024-01-29'
