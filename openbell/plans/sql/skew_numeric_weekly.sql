SELECT feature, week_start, n, psi AS psi_training, psi_previous FROM $weekly_drift WHERE n > 0
