SELECT symbol, tick_time::DATE AS trade_date,
       first(price ORDER BY tick_time, tick_id) FILTER (isfinite(price)) AS open_price,
       max(price) FILTER (isfinite(price)) AS high_price,
       min(price) FILTER (isfinite(price)) AS low_price,
       last(price ORDER BY tick_time, tick_id) FILTER (isfinite(price)) AS close_price,
       coalesce(sum(quantity), 0)::BIGINT AS volume,
       coalesce(sum(price * quantity / 1000) FILTER (isfinite(price)), 0) AS turnover,
       count(*) AS n_ticks
FROM (SELECT DISTINCT * FROM price_ticks)
WHERE symbol IS NOT NULL AND tick_time IS NOT NULL
GROUP BY ALL
