SELECT symbol, trade_date, volume, venue,
       CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
       CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
       CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
       CASE WHEN isfinite(turnover) THEN turnover END AS turnover,
       row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS pos,
       count(*) OVER (PARTITION BY symbol) AS n,
       n - n // 10 AS n_train,
       CASE WHEN pos <= n_train THEN 'train' ELSE 'valid' END AS split
FROM $current_prices
