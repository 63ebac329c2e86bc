SELECT week_start, w.feature, rule_id, metric,
       CASE metric WHEN 'psi' THEN psi WHEN 'js' THEN js WHEN 'linf' THEN linf
                   WHEN 'missing_rate' THEN missing_rate END AS observed,
       threshold, severity
FROM $weekly_drift w JOIN alert_rules r ON coalesce(r.feature, w.feature) = w.feature
WHERE isfinite(threshold) AND observed > threshold
