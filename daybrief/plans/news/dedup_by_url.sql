SELECT split_part(url, '?', 1) AS url_key, article_id, url, title, published_at,
       count(*) OVER (PARTITION BY url_key) AS n_copies
FROM articles
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY published_at DESC NULLS LAST, article_id) = 1
