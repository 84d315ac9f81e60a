-- uses: flat_events, run_periods
SELECT site_id, period, event_date, event_ts, user_pseudo_id, event_name, country, source, medium, page_title
FROM flat_events JOIN run_periods ON event_date BETWEEN first_day AND last_day
