"""Size checks that guard broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The count is one cheap aggregate over a table the caller already knows
    to be a lookup; beyond the bound the join stays a shuffle join and
    adaptive execution may still choose a broadcast from measured sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def right_size(df: DataFrame, rows_per_partition: int = 200_000) -> DataFrame:
    """Repartition so each partition holds about ``rows_per_partition`` rows.

    Iterative learners run one small job per step; on a small table, dozens
    of near-empty partitions make every step pay scheduling overhead for
    nothing, while on a large table this spreads the rows evenly.
    """
    n = df.count()
    parts = max(1, -(-n // rows_per_partition))
    return df.repartition(parts)


def partition_by(df: DataFrame, keys: Sequence[str], rows_per_partition: int = 200_000) -> DataFrame:
    """Like :func:`right_size`, with all rows of a key in one partition."""
    return df.repartition(max(1, -(-df.count() // rows_per_partition)), *keys)
