WITH registered AS (
    SELECT run_id, count(DISTINCT split_part(metric_key, '_', 1)) AS n
    FROM $run_metrics
    WHERE contains(metric_key, '_')
    GROUP BY run_id
),
predicted AS (
    SELECT run_id, count(*) AS n FROM $run_predictions GROUP BY run_id
)
SELECT run_id, coalesce(registered.n, 0) AS registry_rows,
       coalesce(predicted.n, 0) AS prediction_rows
FROM training_runs LEFT JOIN registered USING (run_id) LEFT JOIN predicted USING (run_id)
