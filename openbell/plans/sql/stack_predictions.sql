SELECT * EXCLUDE (step) FROM $stacked_predictions
