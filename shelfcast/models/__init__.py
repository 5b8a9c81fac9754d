"""Fitting, tuning, storing and applying demand models."""
