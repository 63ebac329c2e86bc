SELECT * EXCLUDE (turnover, n_ticks) FROM $daily_bars
