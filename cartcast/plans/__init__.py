"""End-to-end jobs that chain history, features, models and exports."""
