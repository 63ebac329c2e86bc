WITH cells AS (
    SELECT symbol, trade_date, split,
           unnest(['open', 'close', 'volume', 'turnover']) AS name,
           unnest([open_price, close_price, volume::DOUBLE, turnover]) AS x
    FROM $known_prices
),
fitted AS (
    SELECT symbol, name, avg(x) AS mean, stddev_samp(x) AS sd, min(x) = max(x) AS flat
    FROM cells
    WHERE split = 'train'
    GROUP BY ALL
),
scores AS (
    SELECT *, CASE WHEN mean IS NULL THEN NULL
                   WHEN flat OR x IS NULL THEN 0
                   ELSE (x - mean) / sd END AS z
    FROM cells JOIN fitted USING (symbol, name)
)
SELECT symbol, trade_date, split,
       max(z) FILTER (name = 'open') AS open_z,
       max(z) FILTER (name = 'close') AS close_z,
       max(z) FILTER (name = 'volume') AS volume_z,
       max(z) FILTER (name = 'turnover') AS turnover_z
FROM scores
GROUP BY ALL
