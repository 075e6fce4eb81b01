"""Streaming refresh of the feature table.

Registrations stream in; the claims rollup of the listed Gulf registrations is
kept as streaming state (its aggregates are algebraic). In update mode each
micro-batch yields the full current claims of the pairs it changed; those
pairs alone get their feature rows rebuilt against the attribute tables (read
whole, as static joins) and swapped into the stored table. A replayed batch
rebuilds the same rows, so restarts neither lose nor double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galeworks.operators import registrants as R
from galeworks.plans.features import build_features, features_from_claims, load_feature_inputs
from galeworks.session import new_work_dir
from galeworks.sources.snapshots import SnapshotTable
from galeworks.streaming.registrants import registrant_stream, source_path

PAIR = ["tract_geoid", "disasterNumber"]


def run_feature_refresh(stream: DataFrame, inputs: dict, table: SnapshotTable,
                        checkpoint: str) -> None:
    claims = R.rollup_claims(R.keep_listed_in_states(stream, inputs["disasters"]))
    attrs = {k: inputs[k] for k in ("svi", "acs_raw", "hazard", "declared_areas",
                                     "exposure_pairs")}

    def refresh(changed: DataFrame, _batch_id: int) -> None:
        fresh = features_from_claims(changed, **attrs)
        pairs = changed.select(*PAIR).distinct()
        kept = table.read().join(pairs, PAIR, "left_anti")
        table.replace(kept.unionByName(fresh))

    q = (claims.writeStream.outputMode("update").foreachBatch(refresh)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def feature_schema(inputs: dict):
    """The feature table's schema, from an empty build."""
    return build_features(**{**inputs, "registrants": inputs["registrants"].limit(0)}).schema


def stream_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the registrants into a new feature table and return it."""
    root = new_work_dir(spark, "stream-features")
    inputs = load_feature_inputs(spark, data_dir)
    table = SnapshotTable(spark, f"{root}/table", feature_schema(inputs))
    run_feature_refresh(registrant_stream(spark, source_path(data_dir)), inputs, table,
                        f"{root}/checkpoint")
    return table.read()
