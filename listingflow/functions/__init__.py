"""Column expressions for parsing individual values, pages and files."""
