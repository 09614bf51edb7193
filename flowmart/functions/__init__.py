"""Column expressions shared by the jobs: text cleaning, number parsing, ratios."""
