"""End-to-end jobs. Each takes (spark, folder of tables) and returns a DataFrame."""
