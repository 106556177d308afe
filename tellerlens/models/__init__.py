"""Spark ML models trained on customer measures."""
