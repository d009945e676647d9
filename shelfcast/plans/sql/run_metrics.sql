-- uses: _logged_metrics
SELECT run_id, regexp_replace(key, '_(mae|rmse|mape)$', '') AS model, site_id,
       max(value) FILTER (ends_with(key, '_mae')) AS mae,
       max(value) FILTER (ends_with(key, '_rmse')) AS rmse,
       max(value) FILTER (ends_with(key, '_mape')) AS mape
FROM _logged_metrics
WHERE regexp_full_match(key, '(?s).+_(mae|rmse|mape)')
GROUP BY ALL
