-- uses: daily_digests
SELECT report_id, n_articles, n_items, digest FROM daily_digests WHERE report_date = DATE '2024-01-29'
