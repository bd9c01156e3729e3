"""Build run tables and per-run diagnostics from raw Spark event logs, without a history server."""
