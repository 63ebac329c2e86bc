WITH prepared AS $daily_series
SELECT symbol, trade_date, step, x AS actual, prediction
FROM $moving_average
WHERE step IS NOT NULL
