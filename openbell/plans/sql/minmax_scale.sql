SELECT symbol, trade_date, x AS open_price, lo, hi, scaled FROM $daily_series
