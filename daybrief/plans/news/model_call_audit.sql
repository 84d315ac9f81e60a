SELECT report_id, call_date, count(*) AS n_calls, count(DISTINCT article_id) AS n_articles,
       count(*) - count(reply) AS n_failed, count(*) FILTER (earlier_answers > 0) AS n_repeats,
       (sum(count(*)) OVER (PARTITION BY report_id ORDER BY call_date))::BIGINT AS calls_to_date
FROM (
    SELECT *, (replied_at AT TIME ZONE 'UTC')::DATE AS call_date, count(reply) OVER earlier AS earlier_answers
    FROM model_replies
    WINDOW earlier AS (
        PARTITION BY report_id, article_id ORDER BY reply_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
GROUP BY report_id, call_date
