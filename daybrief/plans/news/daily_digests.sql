-- uses: daily_summaries
-- Every subscription's digest for a run on each day.
WITH items AS (
    SELECT report_id, report_date, position, lower(summary) NOT IN ('not relevant', 'not relevant.') AS is_shown,
           [coalesce(part, '').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                .replace('"', '&quot;').replace('''', '&#x27;') FOR part IN [title, summary, url]] AS escaped,
           format('<b>{0}</b><br>{1}<br><a href=''{2}''>{2}</a><br><br>', escaped[1], escaped[2], escaped[3]) AS item
    FROM daily_summaries
)
SELECT report_id, report_date, count(position) AS n_articles, count(*) FILTER (is_shown) AS n_items,
       coalesce(string_agg(item, '' ORDER BY position) FILTER (is_shown), 'No relevant news articles today.') AS digest
FROM (SELECT report_id, DATE '2024-01-01' + unnest(range(30))::INTEGER AS report_date FROM subscriptions)
LEFT JOIN items USING (report_id, report_date)
GROUP BY report_id, report_date
