WITH instants AS (
    SELECT tick_time, sum(coalesce(quantity, 0))::BIGINT AS x
    FROM (SELECT DISTINCT tick_id, tick_time, quantity FROM price_ticks)
    WHERE tick_time IS NOT NULL
    GROUP BY tick_time
),
prepared AS (
    SELECT *, 'market' AS symbol, row_number() OVER (ORDER BY tick_time) AS pos,
           count(*) OVER () AS n, n - n // 10 AS n_train
    FROM instants
)
SELECT tick_time, step, x AS actual, prediction
FROM $moving_average
WHERE step IS NOT NULL
