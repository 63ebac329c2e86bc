SELECT DISTINCT symbol, trade_date, run_id, open_price, ma_prediction, arima_prediction,
       lstm_prediction
FROM stored_predictions
QUALIFY run_id = max(run_id) OVER (PARTITION BY symbol)
