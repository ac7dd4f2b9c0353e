"""Join helpers.

Dimension tables (stations, countries, states, ISO codes) are joined to the observation
facts by broadcast, so the facts are never shuffled for a lookup. A broadcast copy lives
in every executor's memory, so a side is broadcast only after a count proves it small;
beyond the bound Spark is told to use its shuffle join (sort-merge, with adaptive execution
splitting skewed partitions). Left to itself, it would judge by the size of the files, and a
small file can hold millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a narrow dimension table may have to be broadcast. Callers project the side to
# the few columns the join needs first (a station id, a code and a name is ~60 bytes a
# row), so the bound keeps a broadcast copy well under 100 MB.
BROADCAST_MAX_ROWS_CONF = "spark.wxarchive.broadcastMaxRows"
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
# Bytes such a table may have, counted as its values' text, at least eight bytes a value.
BROADCAST_MAX_BYTES_CONF = "spark.wxarchive.broadcastMaxBytes"
DEFAULT_BROADCAST_MAX_BYTES = 128 << 20


def broadcast_max_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_MAX_ROWS_CONF, str(DEFAULT_BROADCAST_MAX_ROWS)))


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows of bounded size, else for a sort-merge join.

    The check measures at most ``max_rows + 1`` rows, so it stops early on a large side.
    """
    limit = max_rows if max_rows is not None else broadcast_max_rows(df)
    max_bytes = int(df.sparkSession.conf.get(BROADCAST_MAX_BYTES_CONF, str(DEFAULT_BROADCAST_MAX_BYTES)))
    columns = df.toDF(*[f"c{i}" for i in range(len(df.columns))])  # names may repeat
    widths = [F.greatest(F.octet_length(F.col(c).cast("string")), F.lit(8)).cast("long") for c in columns.columns]
    rows = columns.select(sum(widths, F.lit(0).cast("long")).alias("width")).limit(limit + 1)
    n, size = rows.agg(F.count(F.lit(1)), F.sum("width")).first()
    return F.broadcast(df) if n <= limit and (size or 0) <= max_bytes else df.hint("merge")


def lookup_join(facts: DataFrame, lookup: DataFrame, on, how: str = "left", max_rows: int | None = None) -> DataFrame:
    """Join a dimension onto facts, broadcasting the dimension when its size allows."""
    return facts.join(bounded_broadcast(lookup, max_rows), on=on, how=how)
