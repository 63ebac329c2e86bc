WITH RECURSIVE series AS MATERIALIZED (SELECT * FROM prepared),
forecasts AS (
    SELECT symbol, n_train, n - n_train AS m, 1::BIGINT AS step, avg(x) AS prediction
    FROM series
    WHERE pos BETWEEN 2 * n_train - n + 1 AND n_train
    GROUP BY symbol, n_train, n
    UNION ALL
    SELECT f.symbol, f.n_train, m, step + 1, prediction + (prediction - s.x) / m
    FROM forecasts f JOIN series s ON s.symbol = f.symbol AND s.pos = f.n_train - m + step
    WHERE step < m
)
SELECT s.*, step, prediction
FROM series s LEFT JOIN forecasts f ON s.symbol = f.symbol AND s.pos = f.n_train + step
