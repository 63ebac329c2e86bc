WITH entries AS (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY round(rms, 6)) AS place
    FROM $run_scores
    WHERE n_scored > 0
)
SELECT config_name, model_name, count(*) AS n_runs, count(*) FILTER (place = 1) AS n_wins,
       avg(place) AS mean_rank
FROM entries JOIN training_runs USING (run_id)
GROUP BY ALL
