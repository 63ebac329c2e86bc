WITH objects AS MATERIALIZED (
    SELECT run_id, metrics_json
    FROM training_runs
    WHERE CASE WHEN json_valid(metrics_json) THEN json_type(metrics_json) = 'OBJECT' END
),
members AS (
    SELECT run_id, unnest(json_keys(metrics_json)) AS metric_key,
           generate_subscripts(json_keys(metrics_json), 1) AS place,
           unnest(json_extract(metrics_json, '$$.*')) AS token
    FROM objects
),
flat AS (
    SELECT *
    FROM members
    QUALIFY bool_and(coalesce(json_type(token), 'NULL') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN'))
            OVER (PARTITION BY run_id)
)
SELECT run_id, metric_key,
       CASE WHEN json_type(token) <> 'VARCHAR'
            THEN nullif(try_cast(token::VARCHAR AS DOUBLE), 'NaN'::DOUBLE) END AS number
FROM flat
QUALIFY place = max(place) OVER (PARTITION BY run_id, metric_key)
