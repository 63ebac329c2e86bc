SELECT symbol, n, n - count(open_price) AS n_missing, n_train, n - n_train AS n_valid,
       min(trade_date) FILTER (pos = n_train + 1) AS first_valid_date,
       count(open_price) > 0 AND n > n_train AS can_validate,
       count(open_price) > 0 AND n_train > 40 AS can_window,
       count(open_price) > 0 AND n >= 60 AND min(open_price) > 0 AS can_decompose
FROM $known_prices
GROUP BY symbol, n, n_train
