"""Multi-step jobs that take DataFrames or a configuration and write tables and reports."""
