-- uses: due_calendar, clean_keywords, clean_domains
SELECT report_id, 'no_recipients' AS problem FROM subscriptions
WHERE NOT regexp_matches(coalesce(recipients, ''), '[^,\t-\r\x1c-\x1f\x85\pZ]')
UNION
SELECT report_id, 'no_themes' FROM subscriptions
WHERE NOT regexp_matches(coalesce(array_to_string(themes, ''), ''), '[^\t-\r\x1c-\x1f\x85\pZ]')
UNION
SELECT report_id, 'no_keywords' FROM subscriptions ANTI JOIN clean_keywords USING (report_id)
UNION
SELECT report_id, 'no_domains' FROM subscriptions ANTI JOIN clean_domains USING (report_id)
UNION
SELECT report_id, 'no_senders' FROM subscriptions
ANTI JOIN (SELECT * FROM allowed_senders WHERE regexp_matches(address, '[^\t-\r\x1c-\x1f\x85\pZ]')) USING (report_id)
UNION
SELECT report_id, 'invalid_cadence' FROM due_calendar WHERE cadence NOT IN ('DAILY', 'WEEKLY', 'FORTNIGHTLY')
UNION
SELECT report_id, 'no_traffic' FROM subscriptions
ANTI JOIN (
    SELECT site_id FROM web_events
    WHERE event_name IN ('page_view', 'session_start') AND event_date BETWEEN DATE '2024-01-23' AND DATE '2024-01-29'
) USING (site_id)
UNION
SELECT report_id, 'not_subscribed'
FROM (
    SELECT report_id FROM cadence_settings UNION SELECT report_id FROM watch_keywords
    UNION SELECT report_id FROM watch_domains UNION SELECT report_id FROM allowed_senders
) ANTI JOIN subscriptions USING (report_id)
