"""Column expressions for text, dates, money and order validation rules."""
