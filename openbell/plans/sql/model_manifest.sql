WITH settings AS (
    SELECT * REPLACE (coalesce(model_version, 'v1') AS model_version),
           model_type IN ('joblib', 'pkl', 'keras', 'h5') AS has_file
    FROM model_settings
)
SELECT run_id, model_name, config_name || strftime(finished_at, '-%Y%m%d%H%M%S') AS run_name,
       model_version, model_type,
       CASE WHEN has_file THEN model_name || model_version || '.' || model_type END AS file_name,
       CASE WHEN has_file
            THEN 'gs://models.example/' || config_name || '/models/' || model_name || '_'
                 || model_version
            ELSE 'none' END AS gcs_path
FROM training_runs JOIN settings USING (config_name)
