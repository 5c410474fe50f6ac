"""Spark ML models trained on the permit tables."""
