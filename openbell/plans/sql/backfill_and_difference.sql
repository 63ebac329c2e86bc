WITH changes AS (
    SELECT *, open_price - lag(open_price) OVER (PARTITION BY symbol, split ORDER BY pos) AS change
    FROM $known_prices
)
SELECT symbol, trade_date, split,
       first_value(open_price IGNORE NULLS) OVER ahead AS backfilled,
       first_value(change IGNORE NULLS) OVER ahead AS difference
FROM changes
WINDOW ahead AS (
    PARTITION BY symbol, split ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
)
