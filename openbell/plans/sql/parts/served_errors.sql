SELECT r.symbol, model_name, model_version, target_date,
       CASE WHEN isfinite(prediction) AND isfinite(p.open_price)
            THEN prediction - p.open_price END AS error
FROM (SELECT DISTINCT * FROM inference_log) r
LEFT JOIN $current_prices p ON p.symbol = r.symbol AND trade_date = target_date
WHERE target_date IS NOT NULL
