WITH training AS (
    SELECT symbol, feature, list(x ORDER BY x) AS xs FROM $training_values GROUP BY ALL
),
inference AS (
    SELECT symbol, feature, list(x) AS ys FROM $request_values WHERE x IS NOT NULL GROUP BY ALL
),
bins AS (
    SELECT *, [xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)] AS edges, unnest(range(10)) AS bin
    FROM training JOIN inference USING (symbol, feature)
),
shares AS (
    SELECT symbol, feature, len(xs) AS n_training, len(ys) AS n_inference,
           len([y FOR y IN ys IF y < xs[1] OR y > xs[-1]]) / len(ys) AS outside_share,
           (len([x FOR x IN xs IF len([e FOR e IN edges IF e < x]) = bin]) + 0.5e0)
               / (len(xs) + 5) AS p,
           (len([y FOR y IN ys IF len([e FOR e IN edges IF e < y]) = bin]) + 0.5e0)
               / (len(ys) + 5) AS q
    FROM bins
)
SELECT symbol, feature, n_training, n_inference, sum((q - p) * ln(q / p)) AS psi, outside_share
FROM shares
GROUP BY ALL
