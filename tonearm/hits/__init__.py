"""Predict which tracks become hits using only their metadata."""
