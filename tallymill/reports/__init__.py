"""Reports on accounts, customers, amounts and trends that supplement the batch job's six tables."""
