"""Strict reading of JSON texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def only_value(df: DataFrame, text: Column) -> Column:
    """The VARIANT that ``text`` holds, or null unless it is exactly one valid JSON value.

    Spark's parser stops after the first value; inside brackets, anything that follows it
    becomes a second element or an error.  Of a member that is repeated the last one counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(F.try_variant_get(wrapped, "$[1]", "variant").isNull(), F.try_variant_get(wrapped, "$[0]", "variant"))
