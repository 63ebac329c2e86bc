WITH requests AS (SELECT *, request_day AS period FROM $request_values)
SELECT feature, period AS request_day, n, psi, (
    SELECT count(*)
    FROM alert_rules r
    WHERE coalesce(r.feature, d.feature) = d.feature AND metric = 'psi'
      AND isfinite(threshold) AND threshold < psi
) AS n_alerts
FROM $binned_drift d
WHERE n > 0
