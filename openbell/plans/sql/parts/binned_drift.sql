-- Expects a table `requests` with feature, period and x.
WITH training AS $training_values,
sorted AS (
    SELECT feature, list(x ORDER BY x) AS xs FROM training GROUP BY feature
),
deciles AS (
    SELECT feature, len(xs) AS n_training,
           [xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM sorted
),
expected AS (
    SELECT feature, len([e FOR e IN edges IF e < x]) AS bin, count(*) AS expected
    FROM training JOIN deciles USING (feature)
    GROUP BY ALL
),
observed AS (
    SELECT feature, period, len([e FOR e IN edges IF e < x]) AS bin, count(x) AS observed
    FROM requests JOIN deciles USING (feature)
    GROUP BY ALL
),
periods AS (
    SELECT feature, period, count(*) AS n_rows, count(x) AS n FROM requests GROUP BY ALL
),
shares AS (
    SELECT feature, period, n_rows, n,
           (coalesce(expected, 0) + 0.5e0) / (n_training + 5) AS p,
           CASE WHEN n > 0 AND n_training > 0
                THEN (coalesce(observed, 0) + 0.5e0) / (n + 5) END AS q,
           lag(q IGNORE NULLS) OVER (PARTITION BY feature, bin ORDER BY period) AS before
    FROM (SELECT *, unnest(range(10)) AS bin FROM periods)
    LEFT JOIN deciles USING (feature)
    LEFT JOIN expected USING (feature, bin)
    LEFT JOIN observed USING (feature, period, bin)
)
SELECT feature, period, n, (n_rows - n) / n_rows AS missing_rate,
       sum((q - p) * ln(q / p)) AS psi,
       sum(p * ln(2 * p / (p + q)) + q * ln(2 * q / (p + q))) / 2 AS js,
       max(abs(q - p)) AS linf,
       n * sum((q - p) ^ 2 / p) AS chi2,
       sum((q - before) * ln(q / before)) AS psi_previous
FROM shares
GROUP BY feature, period, n, n_rows
