"""User item stages: functions from DataFrame to DataFrame, run in priority order."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Stage = Callable[[DataFrame], "DataFrame | None"]


def apply_item_stages(items: DataFrame, stages: Iterable[tuple[int, Stage]]) -> DataFrame:
    """Pass items through stages in ascending priority; each returns the next stage's items.

    A stage that returns nothing ends the chain with no items.
    """
    out = items
    for _, stage in sorted(stages, key=lambda s: s[0]):
        nxt = stage(out)
        if nxt is None:
            return out.where(F.lit(False))
        out = nxt
    return out


def append_batches(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from a batch is null there."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
