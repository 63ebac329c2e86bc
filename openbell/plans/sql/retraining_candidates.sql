WITH live AS (
    SELECT symbol, model_name, model_version, count(*) AS n_scored,
           sqrt(avg(error ^ 2)) AS live_rmse
    FROM $served_errors
    WHERE error IS NOT NULL
    GROUP BY ALL
),
registered AS (
    SELECT * FROM $registry_records WHERE latest_of_version
)
SELECT live.*, rms AS registered_rms, live_rmse > rms AS retrain
FROM live LEFT JOIN registered USING (symbol, model_name, model_version)
