WITH registered AS (
    SELECT run_id, count(DISTINCT split_part(metric_key, '_', 1)) AS n
    FROM $run_metrics
    WHERE contains(metric_key, '_')
    GROUP BY run_id
),
predicted AS (
    SELECT run_id, count(*) AS n FROM $run_predictions GROUP BY run_id
),
loads AS (
    SELECT date_trunc('week', finished_at)::DATE AS week_start, count(*) AS n_runs,
           coalesce(sum(registered.n), 0)::BIGINT AS registry_loaded,
           coalesce(sum(predicted.n), 0)::BIGINT AS predictions_loaded
    FROM training_runs LEFT JOIN registered USING (run_id) LEFT JOIN predicted USING (run_id)
    GROUP BY 1
)
SELECT *,
       (SELECT count(*) FROM model_registry)
           + sum(registry_loaded) OVER so_far::BIGINT AS registry_total,
       (SELECT count(*) FROM stored_predictions)
           + sum(predictions_loaded) OVER so_far::BIGINT AS predictions_total
FROM loads
WINDOW so_far AS (ORDER BY week_start)
