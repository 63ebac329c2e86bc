-- Expects a table `categories` with name, seen_in and x.
WITH periods AS (
    SELECT name, seen_in AS period, count(*) AS n,
           lag(seen_in) OVER (PARTITION BY name ORDER BY seen_in) AS previous
    FROM categories
    GROUP BY name, seen_in
),
counts AS (
    SELECT periods.*, x, count(*) FILTER (seen_in = previous) AS a,
           count(*) FILTER (seen_in = period) AS b
    FROM periods JOIN categories USING (name)
    WHERE seen_in IN (period, previous)
    GROUP BY ALL
),
shares AS (
    SELECT *, (a + 0.5e0) / (nullif(sum(a) OVER whole, 0) + 0.5e0 * count(*) OVER whole) AS p,
           (b + 0.5e0) / (n + 0.5e0 * count(*) OVER whole) AS q
    FROM counts
    WINDOW whole AS (PARTITION BY name, period)
)
SELECT name, period, n, previous, sum((q - p) * ln(q / p)) AS psi,
       sum(p * ln(2 * p / (p + q)) + q * ln(2 * q / (p + q))) / 2 AS js, max(abs(q - p)) AS linf
FROM shares
GROUP BY ALL
