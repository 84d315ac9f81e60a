-- uses: article_summaries
SELECT report_id, article_id, count(reply_id) AS attempts, arg_max_null(error, reply_id) AS last_error, summary
FROM article_summaries LEFT JOIN model_replies USING (report_id, article_id)
GROUP BY report_id, article_id, summary
HAVING count(reply) = 0
