"""General-purpose DataFrame operators that stay exact and balanced under key skew."""
