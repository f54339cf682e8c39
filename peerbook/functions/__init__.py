"""Column expressions: time in the business zone, money, status, text formats."""
