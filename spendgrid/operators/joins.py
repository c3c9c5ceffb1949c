"""Join helpers: broadcast of small dimension tables behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference tables (catalogs, rate card, concept words) are tiny; anything above
# this many rows is joined with a shuffle instead of being broadcast.
BROADCAST_MAX_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` hinted for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The count is one cheap job over a dimension table; a table that turns out
    large falls back to a shuffle join chosen by Spark.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
