WITH sides AS (
    SELECT feature, x, 1 AS trains FROM $training_values
    UNION ALL
    SELECT feature, x, 0 FROM $request_values WHERE x IS NOT NULL
),
cumulated AS (
    SELECT feature, trains,
           sum(trains) OVER up_to / nullif(sum(trains) OVER whole, 0)
           - sum(1 - trains) OVER up_to / nullif(sum(1 - trains) OVER whole, 0) AS lead
    FROM sides
    WINDOW up_to AS (PARTITION BY feature ORDER BY x), whole AS (PARTITION BY feature)
)
SELECT feature, count(*) FILTER (trains = 1) AS n_training,
       count(*) FILTER (trains = 0) AS n_inference,
       max(lead) AS d_plus, max(-lead) AS d_minus, max(abs(lead)) AS ks
FROM $monitored_features LEFT JOIN cumulated USING (feature)
GROUP BY feature
