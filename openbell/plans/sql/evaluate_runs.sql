SELECT *, coalesce(round(rms, 6), -1) AS logged_rms FROM $run_scores
