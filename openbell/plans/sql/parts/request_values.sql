WITH cells AS (
    SELECT symbol, request_time::DATE AS request_day,
           date_trunc('week', request_time)::DATE AS week_start,
           unnest(['open_price', 'close_price', 'volume']) AS feature,
           unnest([open_price, close_price, volume::DOUBLE]) AS x
    FROM (SELECT DISTINCT * FROM inference_log)
)
SELECT * REPLACE (CASE WHEN isfinite(x) THEN x END AS x) FROM cells
