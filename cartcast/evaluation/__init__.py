"""Basket selection from model scores, and evaluation metrics."""
