WITH categories AS (
    SELECT DISTINCT request_id, model_name AS name, request_time::DATE AS seen_in, venue AS x
    FROM inference_log
)
SELECT name AS model_name, period AS request_day, n, previous AS previous_day, psi, js, linf
FROM $category_skew
