"""Size-checked broadcast for dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for a broadcast join only after checking it holds at most
    ``max_rows`` rows; a larger table is returned unmarked and joins by shuffle.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a
    dimension and bounded for anything else.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
