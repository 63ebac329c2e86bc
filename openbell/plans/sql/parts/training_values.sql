WITH cells AS (
    SELECT symbol, unnest(['open_price', 'close_price', 'volume']) AS feature,
           unnest([open_price, close_price, volume::DOUBLE]) AS x
    FROM $current_prices
)
SELECT * FROM cells WHERE isfinite(x)
