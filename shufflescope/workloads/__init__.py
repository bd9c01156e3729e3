"""Shuffle workloads that read and write text files, run individually or as a benchmark sweep."""
