"""Model training, persistence and scoring."""
