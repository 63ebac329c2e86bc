WITH numbered AS (
    SELECT symbol, trade_date, ln(open_price) AS log_open,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS pos,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM $filled_prices
    WHERE COLUMNS(*) IS NOT NULL AND open_price > 0
)
SELECT * EXCLUDE (n), CASE WHEN pos <= n - n // 10 THEN 'train' ELSE 'valid' END AS split
FROM numbered
