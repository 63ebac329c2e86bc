WITH trended AS (
    SELECT tick_id, symbol, x AS observed, ((pos - 1) % 30)::INT AS phase,
           CASE WHEN n < 60 THEN 'too_short'
                WHEN min(x) OVER (PARTITION BY symbol) <= 0 THEN 'not_positive'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' AND pos BETWEEN 16 AND n - 15
                THEN (avg(x) OVER earlier + avg(x) OVER later) / 2 END AS trend
    FROM $tick_series
    WINDOW earlier AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING),
           later AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 14 PRECEDING AND 15 FOLLOWING)
),
phases AS (
    SELECT symbol, phase, avg(observed / trend) AS mean FROM trended GROUP BY ALL
),
pattern AS (
    SELECT symbol, phase, mean / avg(mean) OVER (PARTITION BY symbol) AS seasonal FROM phases
)
SELECT tick_id, symbol, observed, phase, trend, seasonal, observed / trend / seasonal AS resid,
       status
FROM trended JOIN pattern USING (symbol, phase)
