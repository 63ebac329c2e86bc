WITH weeks AS (
    SELECT model_name, model_version, date_trunc('week', target_date)::DATE AS week_start,
           count(*) AS n_requests, count(error) AS n_scored, count(error) / count(*) AS coverage,
           sqrt(avg(error ^ 2)) AS rmse
    FROM $served_errors
    GROUP BY ALL
)
SELECT *, rmse - lag(rmse) OVER (PARTITION BY model_name, model_version ORDER BY week_start)
              AS rmse_change
FROM weeks
