-- uses: period_metrics
SELECT site_id, metric,
       row_number() OVER (PARTITION BY site_id, metric ORDER BY value DESC, label NULLS LAST)::INTEGER AS rank,
       label, value
FROM period_metrics
WHERE period = 'recent' AND metric IN ('sources', 'countries')
QUALIFY rank <= 5
