-- The events with their nested fields pulled out.
SELECT site_id, event_date, event_ts, received_at, user_pseudo_id, event_name,
       geo.country AS country, traffic_source.source AS source, traffic_source.medium AS medium,
       [param FOR param IN event_params IF param.key = 'page_title'][1].value.string_value AS page_title,
       epoch_us(received_at) - epoch_us(event_ts) > 86400000000 AS is_late
FROM web_events
