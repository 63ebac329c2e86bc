"""Forecasting models: fitted by Spark jobs, saved as tables, applied as DataFrame transforms."""
