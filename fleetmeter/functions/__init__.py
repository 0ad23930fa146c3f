"""Column expressions for text, amounts, timestamps and CSV lines."""
