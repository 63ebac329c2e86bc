SELECT model_name, step, count(*) AS n, sqrt(avg(error ^ 2)) AS rmse, avg(error) AS bias
FROM $stacked_predictions
WHERE error IS NOT NULL
GROUP BY ALL
