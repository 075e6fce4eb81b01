"""Keeping the stored feature table current as registrant batches land.

Feature rows of a (tract, disaster) pair depend only on that pair's
registrations and on the attribute tables, so a new batch only needs the
pairs it touches rebuilt: their registrations are gathered from everything
landed so far, rolled up and joined to the attributes, and the result
replaces exactly those pairs in a snapshot table. Other rows are carried over
unchanged, and merging the same batch again rebuilds the same rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeworks.operators import registrants as R
from galeworks.plans.features import build_features, load_feature_inputs
from galeworks.session import new_work_dir
from galeworks.sources.snapshots import SnapshotTable

PAIR = ["tract_geoid", "disasterNumber"]

# Registrants refreshed before this instant form the first batch.
BATCH_CUTOFF = datetime(2020, 1, 1)


def touched_pairs(batch: DataFrame, disasters: DataFrame) -> DataFrame:
    """Distinct (tract, disaster) pairs whose claims the batch contributes to."""
    rows = R.with_tract(R.keep_listed_in_states(batch, disasters))
    return rows.where(F.col("tract_geoid").isNotNull() & F.col("disasterNumber").isNotNull()
                      ).select(*PAIR).distinct()


def registrations_of(registrants: DataFrame, pairs: DataFrame) -> DataFrame:
    """Registrations whose derived pair is among ``pairs`` (a semi join, rows kept whole)."""
    cols = registrants.columns
    tagged = R.with_tract(registrants).join(pairs, PAIR, "left_semi")
    return tagged.select(*cols)


def merge_batch(table: SnapshotTable, landed: DataFrame, batch: DataFrame, inputs: dict) -> str:
    """Rebuild the pairs ``batch`` touches from all ``landed`` rows and swap them in."""
    pairs = touched_pairs(batch, inputs["disasters"]).checkpoint(eager=True)
    fresh = build_features(**{**inputs, "registrants": registrations_of(landed, pairs)})
    kept = table.read().join(pairs, PAIR, "left_anti")
    return table.replace(kept.unionByName(fresh))


def incremental_features(spark: SparkSession, inputs: dict, root: str) -> DataFrame:
    """Store the table built from the older batch, then merge the newer batch into it."""
    regs = inputs["registrants"]
    early = regs.where(F.col("lastRefresh") < F.lit(BATCH_CUTOFF))
    late = regs.where(~(F.col("lastRefresh") < F.lit(BATCH_CUTOFF)))
    first = build_features(**{**inputs, "registrants": early})
    table = SnapshotTable(spark, root, first.schema)
    table.replace(first)
    merge_batch(table, regs, late, inputs)
    return table.read()


def merge_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "features-incremental")
    return incremental_features(spark, load_feature_inputs(spark, data_dir), root)
