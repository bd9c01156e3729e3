"""Spark ML models trained on past runs for cost prediction, run classification and slowdown diagnosis."""
