"""Output table definitions and their merge logic."""
