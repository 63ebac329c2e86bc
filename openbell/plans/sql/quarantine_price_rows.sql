WITH deliveries AS (
    SELECT row_id, symbol, trade_date, count(*) AS copies FROM daily_prices GROUP BY ALL
)
SELECT d.row_id, symbol, trade_date,
       CASE WHEN symbol IS NULL THEN 'no_symbol'
            WHEN trade_date IS NULL THEN 'no_date'
            ELSE 'superseded' END AS reason,
       copies, kept.row_id AS kept_row_id
FROM deliveries d LEFT JOIN $current_prices kept USING (symbol, trade_date)
WHERE d.row_id IS DISTINCT FROM kept.row_id
