"""Candidate generation, feature engineering, holdout splits and feature monitoring."""
