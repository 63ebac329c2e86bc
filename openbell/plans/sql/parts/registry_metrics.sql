WITH listed AS (
    SELECT *, unnest(metric_names) AS metric_name,
           generate_subscripts(metric_names, 1)::INT AS metric_no
    FROM (SELECT DISTINCT * FROM model_registry)
)
SELECT run_id, model_name, time_stamp, metric_no, symbol, model_version, metric_name,
       metric_values[metric_no] AS value_text,
       CASE WHEN regexp_full_match(value_text, '[-+.0-9eE]+')
                 AND isfinite(try_cast(value_text AS DOUBLE))
            THEN try_cast(value_text AS DOUBLE) END AS metric_value
FROM listed
