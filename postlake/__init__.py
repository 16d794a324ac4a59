"""postlake: turn raw feeds of posts and captured web pages into clean Spark tables.

The package is a set of plain DataFrame-to-DataFrame functions:

* ``sources``   read landed JSON batches, CSV exports, captured listing and HTML pages
* ``functions`` column-level helpers (paths, URLs, JSON, HTML, text)
* ``operators`` relational building blocks (dedup, key membership, ranking, chains, sketches)
* ``sinks``     write batches, snapshots and curated tables
* ``streaming`` incremental and stateful versions of the ingest and curation jobs
* ``plans``     the end-to-end jobs, each a function of ``(spark, data_dir)``
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "sinks"]


def _pickle_by_value() -> None:
    """Ship this package's Python helpers to executors inside the task closures.

    Python workers may not have the package installed; pickling its
    functions by value lets ``mapInPandas``/``applyInPandas`` helpers run
    anywhere Spark runs Python.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
