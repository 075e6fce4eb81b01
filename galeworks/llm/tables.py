"""Shared table helpers: reading, writing once, and numbering rows without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galeworks.session import new_work_dir
from galeworks.sources.readers import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables in ``data_dir``, with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and return the table read back.

    Later steps then see the same rows however often they read them, and a lost
    executor costs only the tasks it was running.
    """
    path = new_work_dir(df.sparkSession, purpose) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(keys: DataFrame, counted: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``keys``, broadcast to all tasks if the written table ``counted`` has few rows.

    It spares shuffling whole texts for a short list of keys. A longer list is joined by
    a shuffle, with the same result. Counting a written table reads no data.
    """
    return F.broadcast(keys) if counted.count() <= rows else keys


def document_key() -> Column:
    """A 64-bit key of a document row, made from its id and text.

    Rows equal in both share a key, so copies of one row are treated alike.
    """
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def with_slots(table: DataFrame, key: str, out: str) -> DataFrame:
    """Number the rows of each ``key`` value from 0 without gaps, in column ``out``.

    ``table`` must be a written table with a unique long ``row`` (from
    ``monotonically_increasing_id``). Rows are numbered inside blocks, one for each
    writing task, and each block starts where the ones before it ended, so a key
    that holds most of the table is still numbered by many tasks.
    """
    blocked = table.withColumn("block", F.shiftright("row", 33))
    starts = (blocked.groupBy(key, "block").agg(F.count("*").alias("n"))
              .select(key, "block", F.coalesce(
                  F.sum("n").over(Window.partitionBy(key).orderBy("block")
                                  .rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)).alias("before")))
    inside = F.row_number().over(Window.partitionBy(key, "block").orderBy("row")) - 1
    return (blocked.withColumn("inside", inside).join(starts, [key, "block"])
            .withColumn(out, F.col("before") + F.col("inside"))
            .drop("block", "before", "inside"))
