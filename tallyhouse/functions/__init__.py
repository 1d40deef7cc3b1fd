"""Column expressions for amounts, months, export cells and wallet transaction descriptions."""
