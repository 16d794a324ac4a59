"""Turn raw documents into training tokens, one stage after the other.

Each stage takes (spark, documents, data folder) and returns what it keeps; its result
is written to the shared work folder and read again by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.config import new_work_dir, read_table
from postlake.llm.compression_rules import keep_good
from postlake.llm.decontamination import without_contaminated
from postlake.llm.piece_encoding import encode_documents
from postlake.llm.pseudonyms import with_pseudonyms
from postlake.llm.simhash import one_of_each_group


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pseudonyms(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal values in the texts."""
    return with_pseudonyms(docs)


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as token ids."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("pseudonyms", pseudonyms),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the token ids of those kept."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
