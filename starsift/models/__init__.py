"""Sentiment scorers and models trained on review data."""
