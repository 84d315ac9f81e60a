-- uses: dedup_by_url, feed_ingest
WITH versions AS (
    SELECT url_key, article_id, articles.url, articles.title, description, articles.published_at, false AS is_fetched,
           NULL AS response_id, NULL AS position
    FROM dedup_by_url JOIN articles USING (article_id)
    UNION ALL
    SELECT split_part(url, '?', 1), NULL, url, title, description, published_at, true, response_id, position
    FROM feed_ingest
), survivors AS (
    SELECT *, max(article_id) OVER (PARTITION BY url_key) AS stored_id
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY url_key ORDER BY published_at DESC NULLS LAST, is_fetched DESC, response_id DESC, position
    ) = 1
)
SELECT url_key, stored_id AS article_id, url, title, description, published_at,
       CASE WHEN NOT is_fetched THEN 'kept' WHEN stored_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM survivors
