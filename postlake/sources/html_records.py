"""Records of captured HTML pages, described by selectors."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from postlake.functions.selectors import Selector, read_records

#: A field is a selector for its text, or a pair (selector, attribute).
Field = str | tuple[str, str]


def extract_records(pages: DataFrame, container: str, fields: Mapping[str, Field], id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per element that a field matches inside a container: ``record_index, field, value_index, value``.

    Selectors know tags, ``.class``, ``#id``, ``[attribute]`` with all comparisons, descendants,
    ``>`` and ``,``; those of fields apply inside the container.  Both indexes count from 0 in
    document order.  Scripts are never markup, and missing end tags hide nothing.  Null and empty
    pages and fields without a match give no rows; an absent attribute gives a null value.
    """
    outer = Selector.parse(container)
    inner = {name: (Selector.parse(f), None) if isinstance(f, str) else (Selector.parse(f[0]), f[1]) for name, f in fields.items()}
    id_type = pages.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, page = [], []
            for k, html in enumerate(batch.column(1)):
                found = read_records(html.as_py() or "", outer, inner)
                rows += found
                page += [k] * len(found)
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.int32(), pa.string(), pa.int32(), pa.string())
            arrays = [pa.array(list(values), kind) for values, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(page, pa.int64())), *arrays], ["id", "record_index", "field", "value_index", "value"])

    found = pages.select(pages[id_col].alias("id"), pages[html_col].cast("string").alias("html")).mapInArrow(
        run, f"id {id_type}, record_index int, field string, value_index int, value string"
    )
    return found.withColumnRenamed("id", id_col)
