WITH daily AS $daily_series,
cutoffs AS (
    SELECT symbol, max(trade_date) AS cutoff_date, max(pos) AS n
    FROM daily
    GROUP BY symbol, date_trunc('month', trade_date)
),
prepared AS (
    SELECT c.cutoff_date::VARCHAR || c.symbol AS symbol, c.symbol AS name, cutoff_date,
           x, pos, c.n, c.n - c.n // 10 AS n_train
    FROM cutoffs c JOIN daily d ON d.symbol = c.symbol AND d.pos <= c.n
)
SELECT name AS symbol, cutoff_date, n_train, n - n_train AS n_valid,
       sqrt(avg((prediction - x) ^ 2)) AS rmse
FROM $moving_average
WHERE step IS NOT NULL
GROUP BY ALL
