SELECT symbol, model_name, run_id, model_version, time_stamp, gcs_path, rms,
       rms - lag(rms) OVER history AS rms_change,
       count(*) OVER (PARTITION BY symbol, model_name) AS n_records
FROM $registry_records
WINDOW history AS (PARTITION BY symbol, model_name ORDER BY time_stamp, run_id)
QUALIFY row_number() OVER history = n_records
