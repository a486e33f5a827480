"""Column expressions for timestamps, numbers, JSON values and series labels."""
