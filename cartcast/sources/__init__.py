"""Read input tables and write results."""
