"""A join helper for small tables whose size Spark can't know.

Tables read from files are joined plainly: Spark knows their size and broadcasts
them while they are small, and adaptive execution measures others after their
shuffle. Two kinds of small table look large to Spark: a file listing made on
the driver carries no size, and a manifest joined from two tables is taken for
their product. These are counted before they are marked for broadcast, which
spares the large side a shuffle. Single figures (a global total, the list of
months) enter as scalar subqueries rather than joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows that may be shipped to every executor: some 20 MB of file paths and times.
BROADCAST_ROW_LIMIT = 100_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows. A larger side is returned
    unchanged, so the join shuffles.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
