WITH errors AS (
    SELECT run_id, model_name, time_stamp, first(metric_value ORDER BY metric_no) AS rms
    FROM $registry_metrics
    WHERE metric_name = 'rms'
    GROUP BY ALL
)
SELECT *, row_number() OVER (
              PARTITION BY symbol, model_name, model_version ORDER BY time_stamp DESC, run_id DESC
          ) = 1 AS latest_of_version
FROM (SELECT DISTINCT * FROM model_registry) LEFT JOIN errors USING (run_id, model_name, time_stamp)
