-- uses: article_search_backfill
SELECT report_id, position, article_id, url, title, published_at
FROM article_search_backfill JOIN articles USING (article_id)
WHERE report_date = DATE '2024-01-29'
