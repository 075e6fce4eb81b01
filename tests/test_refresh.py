"""Incremental and streaming feature refreshes end equal to a full build."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of_spark
from galeworks.plans import features as FT
from galeworks.plans import refresh as RF
from galeworks.sources.readers import read_table
from galeworks.sources.snapshots import SnapshotTable
from galeworks.streaming import features as SF


def test_incremental_merge_equals_full_build(spark, any_dir):
    assert_same_rows(RF.merge_features_incremental(spark, any_dir), duck(any_dir),
                     FT.FEATURE_TABLE_SQL)


def test_rerunning_the_new_batch_changes_nothing(spark, odd_dir, tmp_out):
    inputs = FT.load_feature_inputs(spark, odd_dir)
    first = RF.incremental_features(spark, inputs, os.path.join(tmp_out, "t"))
    before = rows_of_spark(first)
    table = SnapshotTable(spark, os.path.join(tmp_out, "t"), first.schema)
    late = inputs["registrants"].where(~(F.col("lastRefresh") < F.lit(RF.BATCH_CUTOFF)))
    RF.merge_batch(table, inputs["registrants"], late, inputs)
    assert rows_of_spark(table.read()) == before


def test_stream_refresh_equals_full_build_across_restarts(spark, odd_dir, tmp_out):
    regs = read_table(spark, odd_dir, "registrants").withColumn(
        "__p", F.pmod(F.xxhash64("id", "lastRefresh"), F.lit(3)))
    incoming = os.path.join(tmp_out, "incoming")
    inputs = FT.load_feature_inputs(spark, odd_dir)
    table = SnapshotTable(spark, os.path.join(tmp_out, "table"), SF.feature_schema(inputs))
    ck = os.path.join(tmp_out, "ck")
    for p in range(3):
        regs.where(F.col("__p") == p).drop("__p").coalesce(1).write.parquet(
            os.path.join(incoming, f"part{p}"))
        SF.run_feature_refresh(SF.registrant_stream(spark, incoming + "/*"), inputs, table, ck)
    assert_same_rows(table.read(), duck(odd_dir), FT.FEATURE_TABLE_SQL)


def test_stream_refresh_job_matches_sql(spark, small_dir):
    assert_same_rows(SF.stream_features_refresh(spark, small_dir), duck(small_dir),
                     FT.FEATURE_TABLE_SQL)
