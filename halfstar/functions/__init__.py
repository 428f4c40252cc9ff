"""Column expressions for ratings, text fields, dates and error metrics."""
