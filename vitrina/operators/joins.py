"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a configuration-sized side may have to be broadcast explicitly.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``limit`` rows.

    Meant for configuration tables (seeds, their listing pages, crawl rules) whose size does not
    follow the captured data. Beyond the limit the side is left to the planner, which shuffles it.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
