-- The days of the default backfill.
SELECT DATE '2024-01-01' + n::INTEGER AS report_date,
       TIMESTAMPTZ '2024-01-01 08:00:00+00' + to_hours(24 * n) AS run_time
FROM range(30) AS days(n)
