WITH known AS (
    SELECT DISTINCT tick_id, symbol, tick_time, CASE WHEN isfinite(price) THEN price END AS price
    FROM price_ticks
    WHERE symbol IS NOT NULL AND tick_time IS NOT NULL
)
SELECT tick_id, symbol, price IS NULL AS was_filled,
       coalesce(last_value(price IGNORE NULLS) OVER earlier,
                last_value(price IGNORE NULLS) OVER later) AS x,
       row_number() OVER earlier AS pos,
       count(*) OVER (PARTITION BY symbol) AS n,
       n - n // 10 AS n_train
FROM known
WINDOW earlier AS (PARTITION BY symbol ORDER BY tick_time, tick_id),
       later AS (PARTITION BY symbol ORDER BY tick_time DESC, tick_id DESC)
QUALIFY x IS NOT NULL
