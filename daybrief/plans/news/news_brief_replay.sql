-- uses: article_search, relevance_verdicts
WITH items AS (
    SELECT report_id, position, relevant AS is_shown,
           [coalesce(part, '').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                .replace('"', '&quot;').replace('''', '&#x27;') FOR part IN [title, summary, url]] AS escaped,
           format('<b>{0}</b><br>{1}<br><a href=''{2}''>{2}</a><br><br>', escaped[1], escaped[2], escaped[3]) AS item
    FROM article_search LEFT JOIN relevance_verdicts USING (report_id, article_id)
)
SELECT report_id, count(position) AS n_articles, count(position) FILTER (is_shown IS NULL) AS n_unanswered,
       count(*) FILTER (NOT is_shown) AS n_rejected, count(*) FILTER (is_shown) AS n_items,
       coalesce(string_agg(item, '' ORDER BY position) FILTER (is_shown), 'No relevant news articles today.') AS digest
FROM subscriptions LEFT JOIN items USING (report_id)
GROUP BY report_id
