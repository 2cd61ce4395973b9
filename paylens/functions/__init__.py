"""Column expressions: exact arithmetic, number parsing, name cleaning and display labels."""
