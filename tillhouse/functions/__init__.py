"""Column expressions for calendar attributes, measures, text and JSON."""
