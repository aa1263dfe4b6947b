"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side, in rows, that the feed broadcasts on purpose.  Rule
# tables hold a few rows per source table and operation.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, row_bound: int | None = None
) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    ``row_bound``, when given, is a known upper bound on the rows of ``df``
    (for instance derived from the row counts of its inputs) and spares the
    count.  Otherwise the rows are counted, which is a small job over an
    already small table.  A larger table is left to the planner: a shuffle
    join, or a broadcast chosen by adaptive execution from the measured size.
    """
    n = row_bound if row_bound is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
