SELECT * FROM $category_drift
