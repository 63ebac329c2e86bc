WITH errors AS (
    SELECT run_id, model_name,
           CASE WHEN isfinite(prediction) AND isfinite(open_price)
                THEN prediction - open_price END AS error
    FROM (SELECT DISTINCT * FROM run_forecasts)
    LEFT JOIN (SELECT DISTINCT * FROM run_actuals) USING (run_id, pos)
)
SELECT run_id, model_name, count(*) AS n_forecasts, count(error) AS n_scored,
       sqrt(avg(error ^ 2)) AS rms
FROM errors
GROUP BY ALL
