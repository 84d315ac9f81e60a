-- uses: due_calendar, clean_keywords, clean_domains
SELECT report_id, report_date, coalesce(keywords, '') AS search_query, coalesce(outlets, '') AS domains,
       strftime(report_date - 1, '%Y-%m-%dT08:00:00Z') AS published_from,
       strftime(report_date - 6, '%Y%m%d') AS first_shard, strftime(report_date, '%Y%m%d') AS last_shard
FROM due_calendar
LEFT JOIN (
    SELECT report_id, string_agg(keyword, ' OR ' ORDER BY keyword) AS keywords FROM clean_keywords GROUP BY report_id
) USING (report_id)
LEFT JOIN (
    SELECT report_id, string_agg(domain, ',' ORDER BY domain) AS outlets FROM clean_domains GROUP BY report_id
) USING (report_id)
WHERE due
