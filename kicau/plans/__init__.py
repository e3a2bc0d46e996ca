"""Ready-made jobs over the landed tables: each takes (spark, folder) and returns a DataFrame."""
