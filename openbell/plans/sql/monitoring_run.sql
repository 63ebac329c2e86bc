WITH skew AS (
    SELECT feature, max(psi_previous) AS skew_psi FROM $weekly_drift GROUP BY feature
),
figures AS (
    SELECT feature, psi AS drift_psi, skew_psi, missing_rate
    FROM $overall_drift LEFT JOIN skew USING (feature)
)
SELECT *, (
    SELECT count(*)
    FROM alert_rules r
    WHERE coalesce(r.feature, f.feature) = f.feature AND isfinite(threshold)
      AND (metric = 'psi' AND (drift_psi > threshold OR skew_psi > threshold)
           OR metric = 'missing_rate' AND missing_rate > threshold)
) AS n_alerts
FROM figures f
