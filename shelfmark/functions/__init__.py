"""Column expressions for titles, years, names, cells and ids."""
