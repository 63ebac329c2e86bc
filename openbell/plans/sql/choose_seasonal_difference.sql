WITH detrended AS (
    SELECT symbol, n_train, pos, x,
           x - (sum(x) OVER (by_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
                + (lag(x, 6) OVER by_date + lead(x, 6) OVER by_date) / 2) / 12 AS d
    FROM $daily_series
    WHERE pos <= n_train AND n_train > 40
    WINDOW by_date AS (PARTITION BY symbol ORDER BY pos)
),
remainders AS (
    SELECT *, d - avg(d) OVER (PARTITION BY symbol, pos % 12) AS remainder FROM detrended
)
SELECT symbol, n_train,
       CASE WHEN max(d) - min(d) <= 1e-9 * max(abs(x)) THEN 0
            ELSE 1 - var_pop(remainder) / var_pop(d) END AS strength,
       (strength > 0.64)::INT AS seasonal_d
FROM remainders
GROUP BY symbol, n_train
