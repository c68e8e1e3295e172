"""Batch jobs on the study tables: cleaning, signal features, statistics and model training."""
