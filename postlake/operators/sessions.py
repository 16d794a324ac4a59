"""Sessions: runs of events per key separated by gaps longer than a threshold.

The events are put in ranges of (key, time), so a key with very many events is spread over many
tasks.  Each range finds its own sessions by ``lag``; where a key goes on in the next range, the
last session of the one and the first of the other are joined if the gap between them is short.
Only one row per key and range is needed to tell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.operators.ranking import in_ranges, join_ranges


def sessions(events: DataFrame, key: str, time: str, tie: str, gap: float, partitions: int | None = None) -> DataFrame:
    """``(key, session_start, session_end, events)`` for gaps over ``gap``.

    ``time`` is numeric (e.g. epoch seconds); ``tie`` makes the order total.
    Equal times share a session (a gap of zero never splits).
    """
    rows = in_ranges(events.select(key, time, tie), [key], [F.col(time), F.col(tie)], partitions)
    in_range = Window.partitionBy(key, "_part").orderBy("_local")
    starts = F.coalesce(F.col(time) - F.lag(time).over(in_range) > gap, F.lit(True)).cast("long")
    rows = rows.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(in_range))
    parts = rows.groupBy(key, "_part", "_session").agg(
        F.min(time).alias("session_start"), F.max(time).alias("session_end"), F.count(F.lit(1)).alias("events")
    )

    ranges = parts.groupBy(key, "_part").agg(
        F.min("session_start").alias("_first"), F.max("session_end").alias("_last"), F.max("_session").alias("_n")
    )
    by_range = Window.partitionBy(key).orderBy("_part")
    goes_on = F.coalesce(F.col("_first") - F.lag("_last").over(by_range) <= gap, F.lit(False)).cast("long")
    ranges = ranges.withColumn("_goes_on", goes_on)
    # Sessions of earlier ranges, less one for each that goes on in the next range.
    before = F.sum(F.col("_n") - F.col("_goes_on")).over(by_range) - F.col("_n")
    parts = join_ranges(parts, ranges.select(key, "_part", before.alias("_before")), [key])
    return parts.groupBy(key, (F.col("_session") + F.col("_before")).alias("_id")).agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")
    ).drop("_id")
