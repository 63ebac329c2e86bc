SELECT model_name, model_version, target_date, count(*) AS n_requests, count(error) AS n_scored,
       sqrt(avg(error ^ 2)) AS rmse
FROM $served_errors
GROUP BY ALL
