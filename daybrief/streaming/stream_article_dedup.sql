SELECT (date_trunc('day', (published_at AT TIME ZONE 'UTC') - INTERVAL 8 HOURS) + INTERVAL 8 HOURS) AT TIME ZONE 'UTC'
           AS window_start,
       split_part(url, '?', 1) AS url_key, article_id, url, published_at,
       count(*) OVER (PARTITION BY window_start, url_key) AS n_copies
FROM articles
WHERE url IS NOT NULL AND indexed_at <= published_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY window_start, url_key ORDER BY published_at DESC, article_id) = 1
