"""Column expressions for text, numbers, timestamps, working time and map coordinates."""
