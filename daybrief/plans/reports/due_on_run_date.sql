-- uses: due_calendar
-- The subscriptions that the default run serves, with the length of their cadence.
SELECT subscriptions.*, report_date, CASE cadence WHEN 'DAILY' THEN 1 WHEN 'WEEKLY' THEN 7 ELSE 14 END AS cadence_days
FROM subscriptions JOIN due_calendar USING (report_id)
WHERE due AND report_date = DATE '2024-01-29'
