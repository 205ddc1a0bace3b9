"""Spark ML models trained on applications and calls."""
