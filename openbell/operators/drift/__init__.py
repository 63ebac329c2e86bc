"""Metrics for feature distribution shift.

*Drift* compares inference data with training data. *Skew* compares inference data with earlier
inference data. Every metric first aggregates rows to counts per value or bin, so even a very
frequent value is reduced to one row before any sort or join.
"""
