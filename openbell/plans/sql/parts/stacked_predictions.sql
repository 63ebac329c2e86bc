WITH cells AS (
    SELECT run_id, symbol, trade_date,
           dense_rank() OVER (PARTITION BY run_id, symbol ORDER BY trade_date) AS step,
           unnest(['ma', 'arima', 'lstm']) AS model_name,
           unnest(['multi_step', 'multi_step', 'one_step']) AS horizon,
           CASE WHEN isfinite(open_price) THEN open_price END AS actual,
           unnest([ma_prediction, arima_prediction, lstm_prediction]) AS prediction
    FROM (SELECT DISTINCT * FROM stored_predictions)
)
SELECT *, prediction - actual AS error FROM cells WHERE isfinite(prediction)
