SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_rows,
       count(DISTINCT tick_id) AS n_ticks,
       count(DISTINCT tick_id) FILTER (symbol IS NULL OR tick_time IS NULL) AS n_no_key,
       count(DISTINCT tick_id) FILTER (price IS NULL OR NOT isfinite(price)) AS n_no_price,
       count(DISTINCT tick_id) FILTER (isfinite(price) AND price <= 0) AS n_not_positive,
       count(DISTINCT tick_id) FILTER (received_at > tick_time + INTERVAL 24 HOUR) AS n_late
FROM price_ticks
GROUP BY ALL
