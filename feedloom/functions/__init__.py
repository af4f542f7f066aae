"""Column expressions for dates, text, JSON and feed XML."""
