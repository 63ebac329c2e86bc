SELECT symbol, model_version, max(trade_date) AS last_date, arg_max(x, pos) AS last_open,
       lo + span * (sum(kernel * scaled) + bias) AS prediction
FROM $daily_series JOIN $linear_weights ON lag_no = pos - n + 39
WHERE n >= 40
GROUP BY symbol, model_version, lo, span, bias
