WITH cells AS (
    SELECT symbol, trade_date,
           unnest(['high_price', 'low_price', 'close_price', 'volume', 'turnover']) AS column_name,
           unnest([high_price, low_price, close_price, volume::DOUBLE, turnover]) AS own
    FROM $known_prices
),
filled AS (
    SELECT *, coalesce(last_value(own IGNORE NULLS) OVER earlier,
                       last_value(own IGNORE NULLS) OVER later) AS x
    FROM cells
    WINDOW earlier AS (PARTITION BY symbol, column_name ORDER BY trade_date),
           later AS (PARTITION BY symbol, column_name ORDER BY trade_date DESC)
)
SELECT symbol, column_name, date_trunc('month', trade_date)::DATE AS month_start,
       count(*) AS n, count(*) - count(own) AS n_filled,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM filled
WHERE x IS NOT NULL
GROUP BY ALL
