"""Spark ML models trained on the Silver studies."""
