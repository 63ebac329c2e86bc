WITH early AS (
    SELECT * FROM daily_prices WHERE loaded_at < TIMESTAMP '2024-06-01'
),
built AS (
    WITH daily_prices AS (SELECT * FROM early)
    SELECT symbol, trade_date, x AS built_price FROM $daily_series
)
SELECT symbol, trade_date, x AS open_price, x - previous AS difference, rolling_mean,
       CASE WHEN built_price IS NULL THEN 'inserted'
            WHEN built_price <> x THEN 'restated'
            ELSE 'kept' END AS status
FROM $daily_features LEFT JOIN built USING (symbol, trade_date)
