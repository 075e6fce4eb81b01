"""Preprocessing and the four regressor families on the log loss target.

Preprocessing is fitted on training rows only: each feature's nulls take its
exact training median, then values are centred by the training mean and
divided by the training population standard deviation (1 when it is 0).
Features with no training value are dropped. The fitted constants are one small
row per feature.

Every family is a function of training rows (``x``, ``y``), test rows (``__tid``, ``x``)
and its parameters. It returns ``__tid`` with ``pred_log``, and the fitted model if any.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeworks.models.trees import Candidate, Growth, fit_trees, predict_trees
from galeworks.operators.knn import knn_predict
from galeworks.operators.quantiles import exact_medians
from galeworks.session import checkpoint_root


@dataclass(frozen=True)
class Prep:
    features: list[str]
    fill: dict[str, float]
    mean: dict[str, float]
    scale: dict[str, float]


def _long(df: DataFrame, features: list[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
                      for f in features])
    return df.select(F.explode(cells).alias("c")).select("c.feature", "c.v")


def fit_medians(df: DataFrame, features: list[str]) -> DataFrame:
    """(feature, fill_value, non_null) for features with at least one value."""
    med = exact_medians(_long(df, features), ["feature"], "v")
    return med.select("feature", F.col("median").alias("fill_value"),
                      F.col("n").alias("non_null"))


def fit_scaling(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """(feature, mean, scale) of the median-filled features."""
    filled = _long(df.select(*[F.coalesce(F.col(f).cast("double"), F.lit(v)).alias(f)
                               for f, v in fills.items()]), list(fills))
    agg = filled.groupBy("feature").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("sd"))
    return agg.select("feature", "mean", F.when(F.col("sd") > 0, F.col("sd"))
                      .otherwise(F.lit(1.0)).alias("scale"))


def fit_prep(train: DataFrame, features: list[str]) -> Prep:
    fills = {r.feature: r.fill_value for r in fit_medians(train, features).collect()}
    kept = [f for f in features if f in fills]
    consts = {r.feature: (r.mean, r.scale) for r in fit_scaling(train, {f: fills[f] for f in kept})
              .collect()}
    return Prep(kept, fills, {f: consts[f][0] for f in kept}, {f: consts[f][1] for f in kept})


def transform(df: DataFrame, prep: Prep) -> DataFrame:
    """Add ``x``: the filled, standardized features as array<double>."""
    xs = [(F.coalesce(F.col(f).cast("double"), F.lit(prep.fill[f])) - F.lit(prep.mean[f]))
          / F.lit(prep.scale[f]) for f in prep.features]
    return df.withColumn("x", F.array(*xs))


def tree_setting(family: str, depth: int | None = None, min_split: int = 2, min_leaf: int = 1,
                 n_trees: int = 1, max_features: float | str = 1.0, max_samples: float = 1.0) -> Candidate:
    """How the trees of a family grow with the given parameters.

    A forest draws features at each split and as many rows as there are; bagging draws
    features once for each tree.
    """
    if family == "decision_tree":
        return Candidate(Growth(min_leaf), 1, depth, min_split)
    if family == "random_forest":
        return Candidate(Growth(min_leaf, 1.0, 1.0, max_features), n_trees, depth, min_split)
    return Candidate(Growth(1, max_samples, max_features, 1.0), n_trees)


def fit_tree_model(train: DataFrame, setting: Candidate) -> DataFrame:
    """The trees of a setting fitted on ``train``, as a checkpointed table."""
    checkpoint_root(train.sparkSession)
    return fit_trees(train, setting.trees, setting.growth).checkpoint(eager=True)


def _predict_trees(family: str):
    def predict(train: DataFrame, test: DataFrame, **params) -> tuple[DataFrame, DataFrame]:
        setting = tree_setting(family, **params)
        model = fit_tree_model(train, setting)
        return predict_trees(model, test, setting.depth, setting.min_split), model
    return predict


def predict_knn(train: DataFrame, test: DataFrame, k: int = 5, weights: str = "uniform",
                p: int = 2):
    return knn_predict(train.select("x", "y"), test.select("__tid", "x"), k, weights, p), None


FAMILIES = {
    "knn": predict_knn,
    "decision_tree": _predict_trees("decision_tree"),
    "random_forest": _predict_trees("random_forest"),
    "bagging": _predict_trees("bagging"),
}

BASELINE_PARAMS = {
    "knn": {"k": 5, "weights": "uniform", "p": 2},
    "decision_tree": {"depth": None, "min_split": 2, "min_leaf": 1},
    "random_forest": {"n_trees": 200, "depth": None, "min_split": 2, "min_leaf": 1,
                      "max_features": 1.0},
    "bagging": {"n_trees": 10, "max_samples": 1.0, "max_features": 1.0},
}
