SELECT symbol, trade_date, open_price AS x, pos, n, n_train, split,
       min(open_price) OVER (PARTITION BY symbol) AS lo,
       max(open_price) OVER (PARTITION BY symbol) AS hi,
       CASE WHEN hi > lo THEN hi - lo ELSE 1 END AS span,
       (open_price - lo) / span AS scaled
FROM $filled_prices
WHERE open_price IS NOT NULL
