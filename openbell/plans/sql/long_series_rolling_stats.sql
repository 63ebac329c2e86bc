WITH paired AS (
    SELECT *, lag(x) OVER (PARTITION BY symbol ORDER BY pos) AS previous FROM $tick_series
)
SELECT tick_id, symbol, x - previous AS difference,
       CASE WHEN x > 0 AND previous > 0 THEN ln(x) - ln(previous) END AS log_diff,
       CASE WHEN pos >= 12 THEN avg(x) OVER recent END AS rolling_mean,
       CASE WHEN pos >= 12 THEN list_stddev_samp(list(x) OVER recent) END AS rolling_std
FROM paired
WINDOW recent AS (PARTITION BY symbol ORDER BY pos ROWS 11 PRECEDING)
