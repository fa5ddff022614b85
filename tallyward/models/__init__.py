"""Scoring and forecasting models that help prioritize what to review."""
