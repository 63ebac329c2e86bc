WITH prepared AS $tick_series
SELECT symbol, n_train, n - n_train AS n_valid,
       arg_min(prediction, step) AS first_prediction,
       arg_max(prediction, step) AS last_prediction,
       sqrt(avg((prediction - x) ^ 2)) AS rmse
FROM $moving_average
GROUP BY ALL
