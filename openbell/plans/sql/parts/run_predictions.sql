WITH files AS (SELECT DISTINCT * FROM run_forecasts)
SELECT run_id, symbol, trade_date,
       nullif(open_price, 'NaN'::DOUBLE) AS open_price,
       nullif(ma.prediction, 'NaN'::DOUBLE) AS ma_prediction,
       nullif(arima.prediction, 'NaN'::DOUBLE) AS arima_prediction,
       nullif(lstm.prediction, 'NaN'::DOUBLE) AS lstm_prediction
FROM (SELECT DISTINCT * FROM run_actuals)
FULL JOIN (SELECT * FROM files WHERE model_name = 'ma') ma USING (run_id, pos)
FULL JOIN (SELECT * FROM files WHERE model_name = 'arima') arima USING (run_id, pos)
FULL JOIN (SELECT * FROM files WHERE model_name = 'lstm') lstm USING (run_id, pos)
JOIN training_runs USING (run_id)
QUALIFY bool_and(trade_date IS NOT NULL) OVER (PARTITION BY run_id)
