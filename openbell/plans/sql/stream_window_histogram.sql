WITH counts AS (
    SELECT request_time::DATE AS request_day, model_name, venue, count(DISTINCT request_id) AS n
    FROM inference_log
    WHERE logged_at <= request_time + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY request_day, model_name) AS share FROM counts
