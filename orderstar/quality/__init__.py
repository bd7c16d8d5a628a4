"""Data quality checks and cleaning for the flat order table."""
