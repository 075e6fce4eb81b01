"""Stable assignment of documents to shards by jump consistent hashing.

A document's id and the number of shards decide its shard; there is no table of
positions on a ring. When shards are appended, only the rows that the new shards
receive move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeworks.llm.tables import read, with_slots, written

SHARDS = 16


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each 64-bit key."""
    state = keys.astype(np.uint64)
    at = np.zeros(len(state), np.int64)
    going = np.arange(len(state))
    target = np.zeros(len(state), np.int64)
    while len(going):
        at[going] = target
        state[going] = state[going] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[going] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        target = ((at[going] + 1) * (2.0 ** 31 / draw)).astype(np.int64)
        going, target = going[target < shards], target[target < shards]
    return at


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every row of ``docs`` (``doc_id``, ``text``) in one of ``shards`` shards.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 1), ``text_crc32``,
    ``law`` (always ``key``), ``shard``, ``slot`` (the place in the shard, gapless from
    0) and ``grown_shard`` (the shard if there were one more). A null text has no bytes.
    Rows with equal ids, or with no id, share a shard and take a slot each.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("shard int, grown_shard int")
    def place(keys: pd.Series) -> pd.DataFrame:
        bits = keys.to_numpy().view(np.uint64)
        return pd.DataFrame({"shard": jump_shards(bits, shards), "grown_shard": jump_shards(bits, shards + 1)})

    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(F.col("doc_id").cast("long")).alias("key"))
    placed = sized.withColumn("at", place("key")).select(
        "doc_id", "size", "text_crc32", "at.*", F.monotonically_increasing_id().alias("row"))
    return with_slots(written(placed, "shards"), "shard", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen shards."""
    return shard_documents(read(spark, data_dir, "documents"))
