"""LLM training data preparation: filtering, deduplication, decontamination and packing."""
