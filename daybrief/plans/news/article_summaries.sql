-- uses: daily_summaries
SELECT report_id, article_id, relevant, summary FROM daily_summaries WHERE report_date = DATE '2024-01-29'
