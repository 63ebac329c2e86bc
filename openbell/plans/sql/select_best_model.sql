SELECT symbol, model_name, model_version, run_id, gcs_path, rms,
       count(*) OVER (PARTITION BY symbol) AS n_candidates
FROM $registry_records
WHERE latest_of_version AND rms >= 0
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY rms, time_stamp DESC, run_id DESC, model_name
) = 1
