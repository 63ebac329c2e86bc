WITH requests AS (
    SELECT DISTINCT request_id, coalesce(model_version, 'v1') AS model_version, recent_opens
    FROM scoring_requests
),
elements AS (
    SELECT request_id, model_version, len(recent_opens) AS n,
           generate_subscripts(recent_opens, 1) AS pos,
           unnest([CASE WHEN isfinite(x) THEN x END FOR x IN recent_opens]) AS own
    FROM requests
    WHERE len(recent_opens) >= 40
),
filled AS (
    SELECT *, coalesce(last_value(own IGNORE NULLS) OVER earlier,
                       last_value(own IGNORE NULLS) OVER later) AS x,
           min(own) OVER (PARTITION BY request_id) AS lo,
           coalesce(nullif(max(own) OVER (PARTITION BY request_id) - lo, 0), 1) AS span
    FROM elements
    WINDOW earlier AS (PARTITION BY request_id ORDER BY pos),
           later AS (PARTITION BY request_id ORDER BY pos DESC)
),
weights AS $linear_weights,
scored AS (
    SELECT request_id, lo + span * (sum(kernel * (x - lo) / span) + bias) AS prediction
    FROM filled f JOIN weights w ON f.model_version = w.model_version AND lag_no = pos - n + 39
    GROUP BY request_id, lo, span, bias
)
SELECT request_id, model_version,
       CASE WHEN model_version NOT IN (SELECT model_version FROM weights) THEN 'unknown_model'
            WHEN prediction IS NULL THEN 'bad_input'
            ELSE 'ok' END AS status,
       prediction
FROM requests LEFT JOIN scored USING (request_id)
