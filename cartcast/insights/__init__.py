"""Reports on product sales, co-purchases and user similarity."""
