"""Model jobs: the feature matrix, a reproducible split and folds, fitted
preprocessing, the four regressors and their baseline scores.

The split and the folds are exact-size draws keyed by a seeded hash of each
row's values (``operators.ranking``), so reruns, repartitioning and row order
never move a row. Every model trains on the log target ``label_log`` and is
scored in dollars, ``pred = e^pred_log - 1``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeworks.functions.metrics import finish_metrics, metric_aggregates
from galeworks.models import regressors as R
from galeworks.operators.ranking import hash_ranks
from galeworks.plans.features import FEATURE_TABLE_CTE, feature_table

# The 27 training features, in feature-table order. fema_claims_mean and
# applications are computed from the claims themselves and so leak the target;
# they are kept here and left out by the leak-free leaderboard.
FEATURES = [
    "applications", "fema_claims_mean", "declaration", "tsa_eligible_rate", "owner_rate",
    "renter_rate", "acs_total_population", "svi_total_population", "median_household_income",
    "pct_poverty", "pct_elderly", "pct_children", "pct_black", "pct_hispanic", "pct_no_vehicle",
    "pct_limited_english", "housing_units", "pct_mobile_homes", "pct_multi_unit",
    "pct_crowded_housing", "max_wind_mph", "total_rainfall_in", "min_distance_km",
    "pct_floodplain", "in_fema_decl", "in_noaa_exposure", "area_sq_mi",
]

_CASTS = ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in FEATURES)

# The matrix, fill values and scaling constants in DuckDB SQL, as checks.
FEATURE_MATRIX_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT tract_geoid, CAST(disasterNumber AS BIGINT) AS disasterNumber,
       CAST(fema_claims_total AS DOUBLE) AS label, CAST(fema_claims_total_log1p AS DOUBLE) AS label_log,
       {_CASTS}
FROM features
"""

IMPUTE_MEDIAN_SQL = f"""
WITH m AS ({FEATURE_MATRIX_SQL}),
l AS (UNPIVOT (SELECT {", ".join(FEATURES)} FROM m) ON {", ".join(FEATURES)} INTO NAME feature VALUE v)
SELECT feature, median(v) AS fill_value, count(v) AS non_null FROM l WHERE v IS NOT NULL GROUP BY 1
"""

STANDARD_SCALE_SQL = f"""
WITH m AS ({FEATURE_MATRIX_SQL}),
l AS (SELECT unnest({FEATURES!r}) AS feature, unnest([{", ".join(FEATURES)}]) AS v FROM m),
med AS ({IMPUTE_MEDIAN_SQL}),
f AS (SELECT l.feature, coalesce(v, med.fill_value) AS v FROM l JOIN med USING (feature))
SELECT feature, avg(v) AS mean,
       CASE WHEN stddev_pop(v) > 0 THEN stddev_pop(v) ELSE 1.0 END AS scale
FROM f GROUP BY 1
"""

SPLIT_SEED = 42
FOLD_SEED = 7
TEST_SHARE = 0.2
N_FOLDS = 5
KEYS = ["tract_geoid", "disasterNumber", "label"]


def matrix_of(features: DataFrame) -> DataFrame:
    """Row keys, dollar and log targets and the 27 features as doubles."""
    return features.select(
        "tract_geoid", F.col("disasterNumber").cast("long").alias("disasterNumber"),
        F.col("fema_claims_total").cast("double").alias("label"),
        F.col("fema_claims_total_log1p").cast("double").alias("label_log"),
        *[F.col(f).cast("double").alias(f) for f in FEATURES])


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_of(feature_table(spark, data_dir))


def split_matrix(matrix: DataFrame, seed: int = SPLIT_SEED, share: float = TEST_SHARE
                 ) -> DataFrame:
    """The matrix with ``is_test`` (exactly ceil(share * n) rows) and a unique ``__tid``."""
    ranked = hash_ranks(matrix, matrix.columns, seed, "__tid").checkpoint(eager=True)
    n = ranked.count()
    k = math.ceil(share * n - 1e-9)
    return ranked.withColumn("is_test", F.col("__tid") < F.lit(k))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_matrix(feature_matrix(spark, data_dir)).select(*KEYS, "is_test")


def fold_rows(train: DataFrame, seed: int = FOLD_SEED, n_folds: int = N_FOLDS) -> DataFrame:
    """Training rows dealt into folds by their rank in a second seeded-hash order."""
    cols = [c for c in train.columns if c not in ("__tid", "is_test")]
    ranked = hash_ranks(train.select(*cols), cols, seed, "__fr")
    return ranked.withColumn("fold", (F.col("__fr") % n_folds).cast("int")).drop("__fr")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_matrix(feature_matrix(spark, data_dir))
    return fold_rows(split.where(~F.col("is_test"))).select(*KEYS, "fold")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill values of the features over all matrix rows; all-null features absent."""
    return R.fit_medians(feature_matrix(spark, data_dir), FEATURES)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and scale of each kept feature after the median fill, over all matrix rows."""
    m = feature_matrix(spark, data_dir)
    fills = {r.feature: r.fill_value for r in R.fit_medians(m, FEATURES).collect()}
    return R.fit_scaling(m, {f: fills[f] for f in FEATURES if f in fills})


# ---------------------------------------------------------------------------
# Fitting and scoring.

def prepared_split(spark: SparkSession, data_dir: str, features: list[str] = FEATURES):
    """(train, test): preprocessing fitted on training rows, ``x`` added to both."""
    split = split_matrix(feature_matrix(spark, data_dir))
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    prep = R.fit_prep(train, features)
    tr = R.transform(train, prep).select("x", F.col("label_log").alias("y"))
    te = R.transform(test, prep).select("__tid", *KEYS, "x")
    return tr, te


def predictions(train: DataFrame, test: DataFrame, family: str, params: dict) -> DataFrame:
    """Test keys with ``pred_log`` and ``pred`` for one model family and parameters."""
    pred, _ = R.FAMILIES[family](train, test, **params)
    out = test.select("__tid", *KEYS).join(pred, "__tid", "left")
    return out.select(*KEYS, "pred_log", F.expm1("pred_log").alias("pred"))


def _regress(family: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        tr, te = prepared_split(spark, data_dir)
        return predictions(tr, te, family, R.BASELINE_PARAMS[family])
    job.__name__ = f"{family}_predictions"
    job.__doc__ = f"Test-row predictions of the baseline {family} model."
    return job


knn_regress = _regress("knn")
tree_regress = _regress("decision_tree")
forest_regress = _regress("random_forest")
bagging_regress = _regress("bagging")


def score(preds: DataFrame, group: list[str]) -> DataFrame:
    """The five dollar metrics of ``label`` against ``pred`` per group, in one pass."""
    aggs = metric_aggregates(F.col("label"), F.col("pred"))
    return preds.groupBy(*group).agg(*aggs).select(*group, *finish_metrics())


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family's baseline model fitted on the training rows and scored on the test rows."""
    tr, te = prepared_split(spark, data_dir)
    tr, te = tr.cache(), te.cache()
    parts = [predictions(tr, te, fam, R.BASELINE_PARAMS[fam]).withColumn("model", F.lit(fam))
             .checkpoint(eager=True) for fam in R.FAMILIES]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return score(allp, ["model"])
