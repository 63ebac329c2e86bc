WITH variants AS (
    SELECT symbol, 'raw' AS variant, trade_date, x FROM $daily_series
    UNION ALL
    SELECT symbol, 'log_diff', trade_date, log_return
    FROM $daily_features
    WHERE log_return IS NOT NULL
)
SELECT *,
       CASE WHEN count(*) OVER recent = 12 THEN avg(x) OVER recent END AS rolling_mean,
       CASE WHEN count(*) OVER recent = 12
            THEN list_stddev_samp(list(x) OVER recent) END AS rolling_std
FROM variants
WINDOW recent AS (PARTITION BY symbol, variant ORDER BY trade_date ROWS 11 PRECEDING)
