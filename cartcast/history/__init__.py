"""Statistics and data quality checks for the order history."""
