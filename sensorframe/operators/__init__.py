"""Distributed algorithms shared across jobs, for long ordered series, skewed keys and reservoir models."""
