-- uses: eligible_articles
SELECT report_id, row_number() OVER (PARTITION BY report_id ORDER BY value_now DESC, keyword)::INTEGER AS rank,
       keyword, value_now, value_prev,
       round_even((value_now - value_prev) / greatest(value_prev, 1) * 100 * 10, 0) / 10 + 0.0 AS change
FROM (
    SELECT report_id, keyword,
           count(DISTINCT url_key) FILTER (published_on >= DATE '2024-01-26') AS value_now,
           count(DISTINCT url_key) FILTER (published_on <= DATE '2024-01-26') AS value_prev
    FROM (SELECT *, unnest(keywords) AS keyword FROM eligible_articles)
    WHERE published_on BETWEEN DATE '2024-01-23' AND DATE '2024-01-29'
    GROUP BY report_id, keyword
)
QUALIFY rank <= 5
