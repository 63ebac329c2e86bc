SELECT *,
       lag(x) OVER ordered AS previous,
       CASE WHEN x > 0 AND previous > 0 THEN ln(x) - ln(previous) END AS log_return,
       CASE WHEN pos >= 12 THEN avg(x) OVER recent END AS rolling_mean,
       CASE WHEN pos >= 12 THEN list_stddev_samp(list(x) OVER recent) END AS rolling_std,
       lead(trade_date) OVER ordered AS next_date,
       (lead(x) OVER ordered > x)::INT AS next_up
FROM $daily_series
WINDOW ordered AS (PARTITION BY symbol ORDER BY pos),
       recent AS (PARTITION BY symbol ORDER BY pos ROWS 11 PRECEDING)
