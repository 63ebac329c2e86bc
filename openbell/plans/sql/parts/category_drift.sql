WITH sides AS (
    SELECT venue, symbol, true AS trains FROM $current_prices
    UNION ALL
    SELECT venue, symbol, false FROM (SELECT DISTINCT * FROM inference_log)
),
cells AS (
    SELECT unnest(['venue', 'symbol']) AS feature, unnest([venue, symbol]) AS x, trains FROM sides
),
counts AS (
    SELECT feature, x, count(*) FILTER (trains) AS a, count(*) FILTER (NOT trains) AS b
    FROM cells
    GROUP BY ALL
),
shares AS (
    SELECT *, (a + 0.5e0) / (nullif(sum(a) OVER whole, 0) + 0.5e0 * count(*) OVER whole) AS p,
           (b + 0.5e0) / (nullif(sum(b) OVER whole, 0) + 0.5e0 * count(*) OVER whole) AS q
    FROM counts
    WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, count(a) AS n_categories, count(*) FILTER (a = 0) AS n_new,
       count(*) FILTER (b = 0) AS n_gone, sum((q - p) * ln(q / p)) AS psi,
       sum(p * ln(2 * p / (p + q)) + q * ln(2 * q / (p + q))) / 2 AS js, max(abs(q - p)) AS linf
FROM (SELECT unnest(['venue', 'symbol']) AS feature) LEFT JOIN shares USING (feature)
GROUP BY feature
