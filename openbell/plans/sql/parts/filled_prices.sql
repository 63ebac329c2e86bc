SELECT symbol, trade_date, pos, n, n_train, split,
       coalesce(last_value(open_price IGNORE NULLS) OVER earlier,
                last_value(open_price IGNORE NULLS) OVER later) AS open_price,
       coalesce(last_value(high_price IGNORE NULLS) OVER earlier,
                last_value(high_price IGNORE NULLS) OVER later) AS high_price,
       coalesce(last_value(low_price IGNORE NULLS) OVER earlier,
                last_value(low_price IGNORE NULLS) OVER later) AS low_price,
       coalesce(last_value(close_price IGNORE NULLS) OVER earlier,
                last_value(close_price IGNORE NULLS) OVER later) AS close_price,
       coalesce(last_value(volume IGNORE NULLS) OVER earlier,
                last_value(volume IGNORE NULLS) OVER later) AS volume,
       coalesce(last_value(turnover IGNORE NULLS) OVER earlier,
                last_value(turnover IGNORE NULLS) OVER later) AS turnover,
       coalesce(last_value(venue IGNORE NULLS) OVER earlier,
                last_value(venue IGNORE NULLS) OVER later) AS venue
FROM $known_prices
WINDOW earlier AS (PARTITION BY symbol ORDER BY pos),
       later AS (PARTITION BY symbol ORDER BY pos DESC)
