"""Column expressions for raw field parsing, tags, text, dates and vectors."""
