WITH sizes AS (SELECT feature, count(*) AS n_training FROM $training_values GROUP BY feature)
SELECT feature, coalesce(n_training, 0) AS n_training, coalesce(n, 0) AS n_inference,
       psi, js, linf, chi2
FROM $overall_drift LEFT JOIN sizes USING (feature)
