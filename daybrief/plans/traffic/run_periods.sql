-- The two periods of the default run.
SELECT * FROM (VALUES
    ('recent', DATE '2024-01-26', DATE '2024-01-29'),
    ('previous', DATE '2024-01-23', DATE '2024-01-26')
) AS periods(period, first_day, last_day)
