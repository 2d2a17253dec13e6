"""Column expressions for time, text, JSON and geometry."""
