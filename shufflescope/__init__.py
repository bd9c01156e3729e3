"""Run shuffle-heavy Spark workloads and analyze their performance."""

__version__ = "0.1.0"
