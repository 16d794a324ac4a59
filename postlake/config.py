"""Session-level helpers: time zone, shared work folders and table loading."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "postlake.work.dir"


def use_utc(spark: SparkSession) -> None:
    """All times in the feed are UTC; render and bucket them that way."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs may write to.

    ``postlake.work.dir`` wins when set; otherwise the cluster's
    ``spark.checkpoint.dir`` is used.  Both must name storage every executor
    can reach (HDFS, object store, shared mount), never a machine-local path.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir (or postlake.work.dir) "
                "to a location every executor can reach"
            )
        # Local mode: driver and executors share this machine, so a fresh
        # folder of its own is shared by construction.
        import tempfile

        root = tempfile.mkdtemp(prefix="postlake-")
        spark.conf.set(WORK_DIR_CONF, root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    return f"{shared_root(spark)}/postlake/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if it is unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/postlake/_checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder.

    Used where a plan is iterated or evaluated twice: the checkpoint freezes
    the rows (so both evaluations agree) and survives executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the feed's Parquet tables, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
