-- uses: flat_events
WITH pages AS (
    SELECT site_id, page_title, histogram(event_date - DATE '2024-01-01') AS views_by_day
    FROM flat_events
    WHERE event_name = 'page_view' AND event_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-28'
    GROUP BY site_id, page_title
), series AS (
    SELECT site_id, page_title, x, coalesce(views_by_day[x], 0)::BIGINT AS y
    FROM (SELECT *, unnest(range(28)) AS x FROM pages)
), sums AS (
    SELECT site_id, page_title, sum(y)::BIGINT AS views, sum(y) * sum(x * x) - sum(x) * sum(x * y) AS height,
           28 * sum(x * x) - sum(x) * sum(x) AS xx,
           28 * sum(x * y) - sum(x) * sum(y) AS xy,
           28 * sum(y * y) - sum(y) * sum(y) AS yy
    FROM series
    GROUP BY site_id, page_title
)
SELECT site_id, page_title, views, xy / xx AS slope, height / xx AS intercept, xy * xy / nullif(xx * yy, 0) AS r_squared
FROM sums
