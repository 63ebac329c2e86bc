SELECT * FROM $registry_metrics
