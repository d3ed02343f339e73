"""Column expressions for parsing, cleaning, key generation, date arithmetic and formatting."""
