"""Trained models that complement the cosine-similarity neighbour models."""
