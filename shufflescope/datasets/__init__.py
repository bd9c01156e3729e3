"""Generate, ingest and validate benchmark datasets, and measure their skew."""
