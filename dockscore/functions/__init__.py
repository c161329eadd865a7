"""Column expressions: dates, exact arithmetic, text and the score formulas."""
