"""Data quality: input profiling, the impact of cleaning and joins, and reconciliation between sources."""
