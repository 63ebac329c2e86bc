SELECT symbol, trade_date, split, list(scaled) OVER before AS features, scaled AS target
FROM $daily_series
WINDOW before AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 40 PRECEDING AND 1 PRECEDING)
QUALIFY pos > 40
