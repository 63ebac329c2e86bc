SELECT *
FROM daily_prices
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
