"""Ranking within groups: top-n, full ordering and pages.

Two strategies, chosen by what the caller needs:

* :func:`top_n` keeps a small number of rows per group.  Spark plans a
  ``WindowGroupLimit`` before the shuffle, so every task ships at most ``n``
  rows per group and a hot group costs no more than a cold one.
* :func:`row_numbers` numbers *every* row of each group.  A window partitioned by the group would
  put a hot group (a topic with a third of all posts) into one task.  The rows are therefore
  range-partitioned on (group, order), numbered inside each partition, and shifted by the counts
  of the preceding partitions (a table of at most one row per group and partition it reaches).
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.config import cut_lineage

# monotonically_increasing_id() is (partition index << 33) + row index in the partition.
_LOCAL_BITS = 33


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (which must be total)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def in_ranges(df: DataFrame, group: Sequence[str], order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """The rows in ranges of (group, order), each range in its own partition.

    Adds ``_part``, the number of the range, and ``_local``, the row's place in it.  The rows are
    checkpointed, so every use sees the same ranges even after a retry.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [*[F.col(g) for g in group], *order]
    place = F.col("_place")
    ranged = df.repartitionByRange(partitions, *cols).sortWithinPartitions(*cols).withColumn("_place", F.monotonically_increasing_id())
    ranged = ranged.withColumn("_part", F.shiftright(place, _LOCAL_BITS)).withColumn("_local", place.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    return cut_lineage(ranged.drop("_place"))


def join_ranges(rows: DataFrame, ranges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Attach what is known of each (group, range); a null key is a key like any other."""
    keys = [*group, "_part"]
    ranges = ranges.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = functools.reduce(operator.and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return rows.join(ranges, same).drop(*[f"_of_{k}" for k in keys])


def row_numbers(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    out: str = "row_number",
    partitions: int | None = None,
    total: str | None = None,
) -> DataFrame:
    """1-based row number of every row within its group, whatever the group's size.

    ``order`` must be a total order within the group (end it with a unique
    column).  With ``total`` the group's row count is added as that column.
    """
    rows = in_ranges(df, group, order, partitions)
    ranges = rows.groupBy(*group, "_part").agg(F.min("_local").alias("_start"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if total:
        ranges = ranges.withColumn(total, F.sum("_n").over(Window.partitionBy(*group)))
    numbered = join_ranges(rows, ranges.drop("_n"), group)
    return numbered.withColumn(out, F.col("_local") - F.col("_start") + F.col("_offset") + 1).drop("_part", "_local", "_start", "_offset")


def pages(numbered: DataFrame, row_number: str, page_size: int) -> DataFrame:
    """Page index and row within page from a 1-based row number."""
    zero = F.col(row_number) - 1
    return numbered.withColumn("page", (zero / page_size).cast("int")).withColumn(
        "page_row", (zero % page_size).cast("int")
    )
