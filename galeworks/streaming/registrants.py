"""Streaming jobs over registrant records as they land.

Both jobs read the records with Structured Streaming, keep their progress in a
checkpoint folder and write through ``foreachBatch`` into a snapshot table.
Each batch's write replaces keys rather than appending, so a batch replayed
after a restart (written, but not yet marked done in the checkpoint) leaves the
table as it was: rows are never lost or doubled.

* The current-version stream merges each micro-batch by id, where only a
  strictly newer ``lastRefresh`` replaces a stored row, so late and out-of-order
  arrivals are handled without a watermark.
* The claims stream keeps the tract and disaster aggregates as streaming state
  (every aggregate is algebraic) and, in update mode, rewrites only the keys a
  micro-batch changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from galeworks.operators import registrants as R
from galeworks.session import new_work_dir
from galeworks.sources.schemas import REGISTRANTS
from galeworks.sources.snapshots import SnapshotTable

CLAIMS_SCHEMA = T.StructType([
    T.StructField("tract_geoid", T.StringType()), T.StructField("disasterNumber", T.LongType()),
    T.StructField("applications", T.LongType()), T.StructField("ppfvl_sum", T.DoubleType()),
    T.StructField("ppfvl_mean", T.DoubleType()), T.StructField("tsa_eligible_rate", T.DoubleType()),
    T.StructField("owner_rate", T.DoubleType()), T.StructField("renter_rate", T.DoubleType()),
])


def registrant_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None
                      ) -> DataFrame:
    """A stream of registrant records from a folder of parquet files, or from one file."""
    reader = spark.readStream.schema(REGISTRANTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def run_latest_versions(stream: DataFrame, table: SnapshotTable, checkpoint: str) -> None:
    """Merge every available micro-batch into the keyed table, then stop."""
    def merge(batch: DataFrame, _batch_id: int) -> None:
        table.replace(R.merge_newer(table.read(), batch))

    q = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def claims_state(stream: DataFrame) -> DataFrame:
    """The claims rollup as a streaming aggregate."""
    return R.rollup_claims(stream)


def run_claims_rollup(stream: DataFrame, table: SnapshotTable, checkpoint: str) -> None:
    """Keep the claims table current: each micro-batch replaces the keys it changed."""
    def upsert(changed: DataFrame, _batch_id: int) -> None:
        table.replace(R.replace_keys(table.read(), changed, list(R.CLAIMS_KEYS)))

    q = (claims_state(stream).writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def source_path(data_dir: str) -> str:
    return os.path.join(data_dir, "registrants.parquet")


def stream_registrant_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the registrants table into a new latest-version table and return it."""
    root = new_work_dir(spark, "stream-current-registrants")
    table = SnapshotTable(spark, f"{root}/table", REGISTRANTS)
    run_latest_versions(registrant_stream(spark, source_path(data_dir)), table, f"{root}/checkpoint")
    return table.read()


def stream_claims_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the registrants table into a new claims rollup table and return it."""
    root = new_work_dir(spark, "stream-claims")
    table = SnapshotTable(spark, f"{root}/table", CLAIMS_SCHEMA)
    run_claims_rollup(registrant_stream(spark, source_path(data_dir)), table, f"{root}/checkpoint")
    return table.read()

