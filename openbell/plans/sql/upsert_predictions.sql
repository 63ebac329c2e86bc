WITH candidates AS (
    SELECT *, true AS is_new FROM $run_predictions
    UNION ALL
    SELECT run_id, symbol, trade_date, nullif(open_price, 'NaN'::DOUBLE),
           nullif(ma_prediction, 'NaN'::DOUBLE), nullif(arima_prediction, 'NaN'::DOUBLE),
           nullif(lstm_prediction, 'NaN'::DOUBLE), false
    FROM stored_predictions
)
SELECT symbol, trade_date, run_id, open_price, ma_prediction, arima_prediction, lstm_prediction
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date
    ORDER BY run_id DESC, is_new DESC, open_price DESC NULLS LAST, ma_prediction DESC NULLS LAST,
             arima_prediction DESC NULLS LAST, lstm_prediction DESC NULLS LAST
) = 1
