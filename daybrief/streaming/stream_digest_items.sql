WITH paired AS (
    SELECT *, regexp_extract(reply, '(?s)[^\t-\r\x1c-\x1f\x85\pZ](.*[^\t-\r\x1c-\x1f\x85\pZ])?') AS summary
    FROM model_replies JOIN articles USING (article_id)
    WHERE url IS NOT NULL AND replied_at BETWEEN indexed_at AND indexed_at + INTERVAL 24 HOURS
), items AS (
    SELECT reply_id, report_id, article_id, summary,
           [coalesce(part, '').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                .replace('"', '&quot;').replace('''', '&#x27;') FOR part IN [title, summary, url]] AS escaped,
           format('<b>{0}</b><br>{1}<br><a href=''{2}''>{2}</a><br><br>', escaped[1], escaped[2], escaped[3]) AS item
    FROM paired
    WHERE lower(summary) NOT IN ('not relevant', 'not relevant.')
)
SELECT * EXCLUDE (escaped) FROM items
