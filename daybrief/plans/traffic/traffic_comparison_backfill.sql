-- uses: daily_label_changes
SELECT * FROM daily_label_changes WHERE rank <= 5
