WITH requests AS (
    SELECT DISTINCT request_id, request_time, symbol, open_price, close_price, volume
    FROM inference_log
),
seen AS (
    SELECT request_id, p.*
    FROM requests r JOIN daily_prices p
      ON p.symbol = r.symbol AND trade_date < request_time::DATE AND loaded_at <= request_time
    QUALIFY row_number() OVER (PARTITION BY request_id, trade_date ORDER BY row_id DESC) = 1
),
known AS (
    SELECT request_id, max(trade_date) AS feature_date,
           arg_max(open_price, trade_date) FILTER (isfinite(open_price)) AS known_open,
           arg_max(close_price, trade_date) FILTER (isfinite(close_price)) AS known_close,
           arg_max(volume, trade_date) FILTER (volume IS NOT NULL) AS known_volume
    FROM seen
    GROUP BY request_id
),
compared AS (
    SELECT *, [CASE WHEN isfinite(open_price) THEN open_price <> known_open END,
               CASE WHEN isfinite(close_price) THEN close_price <> known_close END,
               volume <> known_volume] AS differs
    FROM requests LEFT JOIN known USING (request_id)
)
SELECT request_id, feature_date, known_open, known_close, known_volume,
       list_count(differs)::INT AS n_compared, len([d FOR d IN differs IF d])::INT AS n_differing
FROM compared
