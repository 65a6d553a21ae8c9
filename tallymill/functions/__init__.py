"""Column expressions for dates, money and the business rules shared by all jobs."""
