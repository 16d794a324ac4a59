"""Files with names of their own, written by tasks."""

import os

from postlake.config import new_work_dir
from postlake.sinks.files import write_named_files


def test_files_are_written_while_later_bodies_are_made(spark):
    # Made-up bodies of a megabyte, each telling whether the first file was there when it was made.
    root = new_work_dir(spark, "test_named_files").removeprefix("file:")

    def bodies(_):
        for k in range(60):
            yield f"{k}.txt", f"{os.path.exists(f'{root}/0.txt')} {'x' * (1 << 20)}"

    rows = spark.createDataFrame(spark.sparkContext.parallelize([0], 1).mapPartitions(bodies), "path string, body string")
    assert {r.bytes for r in write_named_files(rows, root).collect()} <= {(1 << 20) + 5, (1 << 20) + 6}
    with open(f"{root}/59.txt") as last:
        assert last.read(4) == "True"
