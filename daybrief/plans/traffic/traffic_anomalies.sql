-- uses: history_days
WITH series AS (
    SELECT sites.site_id, report_date AS event_date, count(event_name) AS views
    FROM (SELECT DISTINCT site_id FROM web_events) AS sites
    JOIN history_days ON report_date <= DATE '2024-01-29'
    LEFT JOIN web_events ON web_events.site_id = sites.site_id AND event_date = report_date AND event_name = 'page_view'
    GROUP BY sites.site_id, report_date
), sums AS (
    SELECT *, sum(views) OVER fortnight AS total, 14 * sum(views * views) OVER fortnight - total * total AS scatter
    FROM series
    WINDOW fortnight AS (PARTITION BY site_id ORDER BY event_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT site_id, event_date, views, total / 14 AS baseline, sqrt(scatter / (14 * 13)) AS spread,
       if(14 * views > total, 'spike', 'drop') AS kind
FROM sums
WHERE event_date >= DATE '2024-01-15' AND (14 * views - total) * (14 * views - total) * 13 > 4 * 14 * scatter
