"""Near-duplicate titles by MinHash with banding (locality-sensitive hashing).

Titles become token sets.  Identical sets are collapsed first, so reposts of
one title cost one signature.  Each distinct set gets ``bands * rows``
min-hashes; sets that agree on all hashes of some band become candidates, and
every candidate is verified with its exact Jaccard similarity, so no returned
pair is false.  With 20 bands of 5 rows a pair at similarity 0.8 is a
candidate with probability 1 - (1 - 0.8**5)**20 > 0.999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.config import cut_lineage

TOKEN_SPLIT = r"(?U)[\W_]+"


def title_tokens(title: Column) -> Column:
    """Distinct lower-cased tokens, split on white space and punctuation."""
    return F.array_distinct(F.array_remove(F.split(F.lower(title), TOKEN_SPLIT), ""))


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicates(
    docs: DataFrame,
    group: str,
    key: str,
    tokens: str,
    threshold: float = 0.8,
    bands: int = 20,
    rows: int = 5,
    min_tokens: int = 3,
) -> DataFrame:
    """Pairs ``(group, key_a < key_b, similarity)`` with Jaccard at least ``threshold``."""
    docs = docs.where(F.size(tokens) >= min_tokens).withColumn("_set", F.array_sort(F.col(tokens)))
    # Equal digests stand for equal sets, so this one must not collide.
    docs = cut_lineage(docs.withColumn("_sid", F.unhex(F.sha2(F.array_join("_set", "\u0001"), 256))))
    sets = docs.select(group, "_sid", "_set").dropDuplicates([group, "_sid"])
    n = bands * rows
    sig = sets.select(group, "_sid", F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.array_min(F.transform(F.col("_set"), lambda t: F.xxhash64(i, t))),
    ).alias("_sig"))
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(b, F.slice(F.col("_sig"), b * rows + 1, rows))
    )
    banded = cut_lineage(sig.select(group, "_sid", F.posexplode(band_keys).alias("_band", "_bucket")))
    a = banded.select(group, "_band", "_bucket", F.col("_sid").alias("_a"))
    b = banded.select(group, "_band", "_bucket", F.col("_sid").alias("_b"))
    cand = a.join(b, [group, "_band", "_bucket"]).where(F.col("_a") < F.col("_b")).select(group, "_a", "_b").distinct()
    sa = sets.select(group, F.col("_sid").alias("_a"), F.col("_set").alias("_sa"))
    sb = sets.select(group, F.col("_sid").alias("_b"), F.col("_set").alias("_sb"))
    verified = cand.join(sa, [group, "_a"]).join(sb, [group, "_b"]).withColumn("similarity", jaccard(F.col("_sa"), F.col("_sb")))
    verified = verified.where(F.col("similarity") >= threshold).select(group, "_a", "_b", "similarity")
    # Expand set pairs to document pairs, and add pairs of documents sharing one set.
    ka = docs.select(group, F.col("_sid").alias("_a"), F.col(key).alias("k1"))
    kb = docs.select(group, F.col("_sid").alias("_b"), F.col(key).alias("k2"))
    across = verified.join(ka, [group, "_a"]).join(kb, [group, "_b"]).select(group, "k1", "k2", "similarity")
    same = ka.join(kb.withColumnRenamed("_b", "_a"), [group, "_a"]).where(F.col("k1") < F.col("k2")).select(
        group, "k1", "k2", F.lit(1.0).alias("similarity")
    )
    both = across.unionByName(same)
    lo, hi = F.least("k1", "k2"), F.greatest("k1", "k2")
    return both.select(group, lo.alias(f"{key}_a"), hi.alias(f"{key}_b"), "similarity").dropDuplicates(
        [group, f"{key}_a", f"{key}_b"]
    )
