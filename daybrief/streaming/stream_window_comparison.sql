-- uses: stream_metrics
SELECT site_id, metric,
       row_number() OVER (PARTITION BY site_id, metric ORDER BY value_now DESC, label NULLS LAST)::INTEGER AS rank,
       label, value_now, value_prev,
       round_even((value_now - value_prev) / greatest(value_prev, 1) * 100 * 10, 0) / 10 + 0.0 AS change
FROM (
    SELECT site_id, metric, label,
           sum(if(window_start = TIMESTAMPTZ '2024-01-26 00:00:00+00', value, 0))::BIGINT AS value_now,
           sum(if(window_start = TIMESTAMPTZ '2024-01-23 00:00:00+00', value, 0))::BIGINT AS value_prev
    FROM stream_metrics
    WHERE window_start IN (TIMESTAMPTZ '2024-01-26 00:00:00+00', TIMESTAMPTZ '2024-01-23 00:00:00+00')
    GROUP BY site_id, metric, label
)
QUALIFY rank <= 5
