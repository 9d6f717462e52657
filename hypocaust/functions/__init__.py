"""Column expressions for row keys, cell parsing, date arithmetic, means and distances."""
