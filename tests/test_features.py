"""The feature table and its inputs against SQL statements of them, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from galeworks.operators import features as FE
from galeworks.plans import features as P
from galeworks.sources import schemas

SQL_CHECKS = [
    (P.svi_feature_table, P.SVI_FEATURES_SQL),
    (P.acs_clean_table, P.CLEAN_ACS_SQL),
    (P.claims_outcome_table, P.CLAIM_OUTCOMES_SQL),
    (P.feature_table, P.FEATURE_TABLE_SQL),
    (P.basic_feature_table, P.BASIC_FEATURE_TABLE_SQL),
    (P.declared_tract_pairs, P.DECLARED_TRACT_PAIRS_SQL),
    (P.hazard_exposure_pairs, P.HAZARD_EXPOSURE_PAIRS_SQL),
    (P.svi_simple_table, P.SVI_SIMPLE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKS, ids=[j.__name__ for j, _ in SQL_CHECKS])
def test_job_matches_sql(spark, any_dir, job, sql):
    assert_same_rows(job(spark, any_dir), duck(any_dir), sql)


def test_feature_schema(spark, small_dir):
    df = P.feature_table(spark, small_dir)
    assert df.columns == FE.FEATURE_COLUMNS
    types = dict(df.dtypes)
    assert types["in_fema_decl"] == "tinyint" and types["declaration"] == "bigint"
    assert types["svi_total_population"] == "bigint" and types["acs_total_population"] == "double"


def test_missing_optional_inputs_give_null_hazard_and_zero_flags(spark, small_dir):
    inputs = P.load_feature_inputs(spark, small_dir)
    inputs["hazard"] = spark.createDataFrame([], schemas.HAZARD)
    inputs["declared_areas"] = None
    inputs["exposure_pairs"] = None
    df = P.build_features(**inputs)
    row = df.agg(F.count_if(F.col("max_wind_mph").isNotNull()).alias("hz"),
                 F.max("in_fema_decl").alias("d"), F.max("in_noaa_exposure").alias("e"),
                 F.collect_set("coverage_label").alias("labels")).first()
    assert row.hz == 0 and row.d == 0 and row.e == 0 and row.labels == ["none"]


def test_absent_hazard_file_reads_as_empty(spark, tmp_out):
    from galeworks.sources.readers import read_optional_table
    df = read_optional_table(spark, f"{tmp_out}/nowhere.parquet", schemas.HAZARD)
    assert df.count() == 0 and df.schema == schemas.HAZARD


def test_missing_required_column_is_named(spark, tmp_out):
    from galeworks.sources.readers import read_parquet_table
    spark.createDataFrame([("1",)], "FIPS string").write.parquet(f"{tmp_out}/svi")
    with pytest.raises(ValueError, match="ST_ABBR"):
        read_parquet_table(spark, f"{tmp_out}/svi", schemas.SVI_TRACTS, schemas.REQUIRED["svi_tracts"])


def test_coverage_marks_never_multiply_rows(spark, small_dir):
    inputs = P.load_feature_inputs(spark, small_dir)
    base = P.build_features(**inputs).count()
    doubled = dict(inputs)
    doubled["declared_areas"] = inputs["declared_areas"].unionAll(inputs["declared_areas"])
    doubled["exposure_pairs"] = inputs["exposure_pairs"].unionAll(inputs["exposure_pairs"])
    assert P.build_features(**doubled).count() == base


def test_feature_table_written_as_csv_and_parquet(spark, small_dir, tmp_out):
    paths = P.write_feature_table(spark, small_dir, tmp_out)
    csv = spark.read.option("header", True).csv(paths["csv"])
    assert csv.columns == FE.FEATURE_COLUMNS
    assert csv.count() == spark.read.parquet(paths["parquet"]).count()


def test_plan_has_no_python_or_cartesian_product(spark, small_dir):
    plan = P.feature_table(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
