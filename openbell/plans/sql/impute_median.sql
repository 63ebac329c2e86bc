WITH known AS $known_prices,
medians AS (
    SELECT symbol,
           median(open_price::DOUBLE) AS open_price,
           median(high_price::DOUBLE) AS high_price,
           median(low_price::DOUBLE) AS low_price,
           median(close_price::DOUBLE) AS close_price,
           median(volume::DOUBLE) AS volume,
           median(turnover::DOUBLE) AS turnover
    FROM known
    GROUP BY symbol
)
SELECT symbol, trade_date,
       coalesce(k.open_price, m.open_price) AS open_price,
       coalesce(k.high_price, m.high_price) AS high_price,
       coalesce(k.low_price, m.low_price) AS low_price,
       coalesce(k.close_price, m.close_price) AS close_price,
       coalesce(k.volume, m.volume) AS volume,
       coalesce(k.turnover, m.turnover) AS turnover,
       (k.open_price IS NULL AND m.open_price IS NOT NULL)::INT
       + (k.high_price IS NULL AND m.high_price IS NOT NULL)::INT
       + (k.low_price IS NULL AND m.low_price IS NOT NULL)::INT
       + (k.close_price IS NULL AND m.close_price IS NOT NULL)::INT
       + (k.volume IS NULL AND m.volume IS NOT NULL)::INT
       + (k.turnover IS NULL AND m.turnover IS NOT NULL)::INT AS n_imputed
FROM known k JOIN medians m USING (symbol)
