"""Key membership and de-duplication.

The feed de-duplicates on the post key ``name`` at three layers: a poll drops
names an earlier poll returned, the lookup drops names the curated table
holds, and curation keeps one row per name.  Here those are joins and
aggregates: no key list is ever brought to the driver unless the caller hands
in a short literal list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored_keys(target: DataFrame, key: str = "name") -> DataFrame:
    """The non-null keys of a target table (repeats kept; joins do not care)."""
    return target.select(key).where(F.col(key).isNotNull())


def existing_keys(target: DataFrame, candidates: DataFrame, key: str = "name", by: Sequence[str] = ()) -> DataFrame:
    """Candidate keys the target already holds, once per ``(by..., key)``.

    An equi semi-join: the target is only probed, never collected.  Null keys
    match nothing.
    """
    cand = candidates.where(F.col(key).isNotNull()).select(*by, key)
    return cand.join(stored_keys(target, key), key, "left_semi").dropDuplicates([*by, key])


def exclude_existing(candidates: DataFrame, target: DataFrame, key: str = "name") -> DataFrame:
    """Candidate rows whose key is not in the target; null keys are kept.

    Rows with a null key cannot match, so they bypass the join instead of
    all hashing to one shuffle partition.
    """
    keyed = candidates.where(F.col(key).isNotNull()).join(stored_keys(target, key).distinct(), key, "left_anti")
    return keyed.unionByName(candidates.where(F.col(key).isNull()))


def filter_keys(df: DataFrame, key: str, values: Sequence[str] | DataFrame) -> DataFrame:
    """Rows whose ``key`` equals one of ``values`` exactly.

    ``values`` may be a literal list (an empty list matches nothing) or a
    one-column DataFrame of keys, which is applied as a semi-join.  Values are
    bound as data, never pasted into SQL text, so quotes are harmless.
    """
    if isinstance(values, DataFrame):
        keys = values.select(F.col(values.columns[0]).alias(key)).where(F.col(key).isNotNull())
        return df.join(keys.distinct(), key, "left_semi")
    values = list(values)
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(key).isin(values))


def distinct_keys(df: DataFrame, key: str = "name") -> DataFrame:
    """GROUP BY key with no aggregate: the distinct keys (null is one key)."""
    return df.select(key).distinct()


def dedup_by_key(df: DataFrame, keys: Sequence[str] = ("name",)) -> DataFrame:
    """One whole row per key; which row survives is unspecified.

    All rows with a null key collapse into one.  Idempotent.
    """
    return df.dropDuplicates(list(keys))
