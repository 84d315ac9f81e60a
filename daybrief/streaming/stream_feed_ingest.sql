-- uses: feed_ingest
SELECT report_id, split_part(url, '?', 1) AS url_key, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       count(DISTINCT response_id) AS n_responses, min(position) AS best_position
FROM feed_ingest JOIN feed_responses USING (response_id, report_id)
GROUP BY report_id, url_key
