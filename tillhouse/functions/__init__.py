"""Column expressions for value serialization, CSV and JSON parsing, and date truncation."""
