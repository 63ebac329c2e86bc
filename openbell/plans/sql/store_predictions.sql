SELECT * FROM $run_predictions
