-- uses: due_calendar, daily_digests, traffic_comparison_backfill
SELECT report_id, report_date, cadence, digest AS news_html, coalesce(comparison, []) AS comparison
FROM due_calendar
JOIN subscriptions USING (report_id)
JOIN daily_digests USING (report_id, report_date)
LEFT JOIN (
    SELECT site_id, report_date,
           list(struct_pack(metric, rank, label, value_now, value_prev, change)
                ORDER BY list_position(['pageviews', 'countries', 'sources'], metric), rank) AS comparison
    FROM traffic_comparison_backfill
    GROUP BY site_id, report_date
) USING (site_id, report_date)
WHERE due
