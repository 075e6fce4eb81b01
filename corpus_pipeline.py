"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept. ``run`` writes every stage's result
as Parquet under the shared work folder, so a stage is never computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galeworks.llm.contamination import drop_contaminated
from galeworks.llm.language import keep_identified
from galeworks.llm.line_dedup import drop_repeated_lines
from galeworks.llm.near_duplicates import drop_near_duplicates
from galeworks.llm.packing import pack_documents, read_vocabulary
from galeworks.llm.tables import read, written


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language is unknown or ambiguous."""
    return keep_identified(docs)


def remove_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that the corpus already has."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place what is left in training sequences."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
