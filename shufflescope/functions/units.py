"""Data size unit conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround

BYTES_PER_MIB = 1024 * 1024

# Run tables round shuffle volume to three decimals and leave spill unrounded.
SHUFFLE_DECIMALS = 3


def to_mib(n_bytes: Column, decimals: int | None = None) -> Column:
    """Convert bytes to MiB, optionally rounding half to even at ``decimals`` places."""
    mib = n_bytes / BYTES_PER_MIB
    return mib if decimals is None else bround(mib, decimals)
