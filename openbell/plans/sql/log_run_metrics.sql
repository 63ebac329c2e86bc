SELECT run_id, metric_key, coalesce(round(number, 6), -1) AS logged_value,
       number IS NULL AS replaced
FROM $run_metrics
