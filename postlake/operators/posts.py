"""Building blocks over the observed feed.

``observations`` holds one row per post returned by a poll, ``polls`` one row
per listing request.  Most reports need one of three views of a post:

* the raw rows, each ``obs_id`` once (redelivered copies are identical);
* the *first* observation of a post (least ``polled_at``, ``poll_id``, ``position``);
* the *latest* state of a post (greatest ``polled_at``, then greatest
  ``poll_id``, then least ``position``).

First and latest are computed with ``min``/``max`` over a struct whose leading
fields are the ordering key.  That is a hash aggregate with map-side partial
aggregation, so a hot post or a hot topic never lands whole in one task, and
ties are resolved deterministically by the key itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "name"


def once(obs: DataFrame, *cols: str) -> DataFrame:
    """Each observation once (``obs_id`` plus ``cols``, or every column).

    Redelivered rows are identical copies of the original, so a plain
    ``distinct`` over the needed columns removes them: a hash aggregate that
    reads only those columns, rather than a sort-based first-row-per-id.
    """
    rows = obs.select("obs_id", *[c for c in cols if c != "obs_id"]) if cols else obs
    return rows.distinct()


def with_poll_time(obs: DataFrame, polls: DataFrame, *extra: str) -> DataFrame:
    """Attach ``polled_at`` (and any other poll columns) to observation rows."""
    return obs.join(polls.select("poll_id", "polled_at", *extra), "poll_id")


def _order_key(first: bool) -> list[Column]:
    if first:
        return [F.col("polled_at"), F.col("poll_id"), F.col("position")]
    return [F.col("polled_at"), F.col("poll_id"), -F.col("position")]


def pick_per_key(
    rows: DataFrame,
    key: str,
    order: Sequence[Column],
    payload: Iterable[str],
    first: bool,
) -> DataFrame:
    """One row per ``key``: the least (``first``) or greatest row by ``order``.

    The ``order`` columns lead the struct so the comparison is lexicographic
    on them; the payload only breaks exact ties.
    """
    payload = list(dict.fromkeys(c for c in payload if c != key))
    packed = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload])
    agg = F.min(packed) if first else F.max(packed)
    return rows.groupBy(key).agg(agg.alias("_s")).select(key, *[F.col(f"_s.{c}").alias(c) for c in payload])


def first_observation(obs: DataFrame, polls: DataFrame, payload: Iterable[str]) -> DataFrame:
    """Each named post's first observation in poll order (polled_at, poll_id, position)."""
    rows = with_poll_time(obs.where(F.col(KEY).isNotNull()), polls)
    return pick_per_key(rows, KEY, _order_key(True), ["polled_at", "poll_id", "position", *payload], first=True)


def latest_state(obs: DataFrame, polls: DataFrame, payload: Iterable[str]) -> DataFrame:
    """Each named post's latest state: greatest polled_at, then poll_id, then least position."""
    rows = with_poll_time(obs.where(F.col(KEY).isNotNull()), polls)
    return pick_per_key(rows, KEY, _order_key(False), ["polled_at", "poll_id", "position", *payload], first=False)


def distinct_posts(obs: DataFrame, *cols: str) -> DataFrame:
    """Distinct named posts with post-fixed columns (topic, creation time, author...)."""
    return obs.where(F.col(KEY).isNotNull()).select(KEY, *cols).dropDuplicates([KEY])


def drop_fields(df: DataFrame, names: Sequence[str] = ("subreddit", "author")) -> DataFrame:
    """Remove attributes from raw posts, keeping all others in order.

    A named column that is absent is ignored rather than an error.
    """
    present = [n for n in names if n in df.columns]
    return df.drop(*present)


SUMMARY_COLUMNS = ["id", "name", "num_comments", "vote", "title", "url", "created"]


def summarize_posts(df: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """The seven-column post summary (after any ``keep`` columns), source types kept."""
    return df.select(
        *keep,
        "id",
        "name",
        "num_comments",
        F.col("score").alias("vote"),
        "title",
        "url",
        F.col("created_utc").alias("created"),
    )


def normalized_topic(col: Column) -> Column:
    """Topic names match as the site matches them: outer spaces and case ignored."""
    return F.lower(F.upper(F.regexp_replace(col, r"(?U)^\s+|\s+$", "")))


def resolve_topics(polls: DataFrame, topics: DataFrame, out: str = "topic_norm") -> DataFrame:
    """Attach the known topic (``topics.topic``) a poll asked for, or null."""
    known = topics.select(
        normalized_topic(F.col("topic")).alias("_tkey"),
        F.col("topic").alias(out),
        F.col("poll_enabled").alias("_enabled"),
    )
    return polls.join(known, normalized_topic(polls["topic"]) == known["_tkey"], "left").drop("_tkey")


def select_topic(polls: DataFrame, topic: str = "movies") -> DataFrame:
    """The polls asking for one topic, matching names as the site does."""
    return polls.where(normalized_topic(F.col("topic")) == normalized_topic(F.lit(topic)))
