SELECT symbol, trade_date, next_date, next_up,
       count(*) OVER (PARTITION BY symbol)
       / count(DISTINCT next_up) OVER (PARTITION BY symbol)
       / count(*) OVER (PARTITION BY symbol, next_up) AS class_weight
FROM $daily_features
WHERE next_up IS NOT NULL
