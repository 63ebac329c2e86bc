SELECT request_time::DATE AS request_day, model_name, venue,
       count(*) FILTER (logged_at < request_time::DATE + 2) AS n,
       count(*) FILTER (logged_at >= request_time::DATE + 2) AS n_late,
       (SELECT max(logged_at) FROM inference_log) >= min(request_time)::DATE + 2 AS closed
FROM (SELECT DISTINCT request_id, request_time, logged_at, model_name, venue FROM inference_log)
GROUP BY 1, 2, 3
