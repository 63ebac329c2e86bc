WITH actuals AS (
    SELECT DISTINCT run_id, symbol, pos, trade_date,
           CASE WHEN isfinite(open_price) THEN open_price END AS price
    FROM run_actuals JOIN training_runs USING (run_id)
    WHERE trade_date IS NOT NULL
),
starts AS (
    SELECT run_id, symbol, min(trade_date) AS first_date FROM actuals GROUP BY ALL
),
titles (model_name, title) AS (
    VALUES ('ma', 'Moving Averages'), ('arima', 'ARIMA'), ('lstm', 'LSTM')
)
SELECT run_id, 'actual' AS line, pos, trade_date, price, 'Actual Data' AS label FROM actuals
UNION ALL
SELECT run_id, 'train', (pos - 1)::INT, trade_date,
       coalesce(last_value(open_price IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY pos),
                last_value(open_price IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY pos DESC)),
       'Model Training Data'
FROM starts JOIN $known_prices USING (symbol)
WHERE trade_date < first_date
UNION ALL
SELECT f.run_id, model_name, pos, trade_date, CASE WHEN isfinite(prediction) THEN prediction END,
       printf('%s Prediction (RMS: %s)', title,
              CASE WHEN isfinite(number) THEN printf('%.2f', number) ELSE 'nan' END)
FROM (SELECT DISTINCT * FROM run_forecasts) f
JOIN actuals USING (run_id, pos)
JOIN titles USING (model_name)
LEFT JOIN $run_metrics m ON m.run_id = f.run_id AND metric_key = model_name || '_rms'
