WITH cells AS (
    SELECT unnest(['open_price', 'high_price', 'low_price', 'close_price', 'volume', 'turnover'])
               AS column_name,
           unnest([open_price, high_price, low_price, close_price, volume::DOUBLE, turnover]) AS x,
           row_id
    FROM (SELECT 1) LEFT JOIN daily_prices ON true
),
judged AS (
    SELECT *, CASE WHEN isfinite(x) THEN x END AS known FROM cells
)
SELECT column_name, count(row_id) AS n_rows, count(row_id) - count(x) AS n_null,
       count(x) - count(known) AS n_not_finite,
       1 - count(known) / nullif(count(row_id), 0) AS missing_rate,
       count(*) FILTER (known <= 0) AS n_not_positive, count(DISTINCT known) AS n_distinct,
       min(known) AS min_value, max(known) AS max_value, avg(known) AS mean_value,
       stddev_samp(known) AS std_value
FROM judged
GROUP BY column_name
