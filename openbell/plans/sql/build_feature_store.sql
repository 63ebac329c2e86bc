SELECT symbol, trade_date, x AS open_price, log_return, rolling_mean, rolling_std, scaled, next_up
FROM $daily_features
