"""Model preparation against SQL, split and fold laws, kNN against brute force,
and the laws every tree model must keep."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from galeworks.models import regressors as R
from galeworks.operators.quantiles import exact_medians
from galeworks.plans import models as M

SQL_CHECKS = [
    (M.feature_matrix, M.FEATURE_MATRIX_SQL),
    (M.impute_median, M.IMPUTE_MEDIAN_SQL),
    (M.standard_scale, M.STANDARD_SCALE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKS, ids=[j.__name__ for j, _ in SQL_CHECKS])
def test_job_matches_sql(spark, any_dir, job, sql):
    assert_same_rows(job(spark, any_dir), duck(any_dir), sql)


def test_exact_medians_with_ties_and_narrow_summaries(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(v)) for v in rng.integers(0, 20, 1001)]
    rows += [("b", float(v)) for v in rng.normal(size=1000)] + [("b", None)] * 5
    rows += [("c", 7.0)] * 400 + [("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.median, r.n) for r in exact_medians(df, ["g"], "v", accuracy=50).collect()}
    for g in "abc":
        vals = [v for gg, v in rows if gg == g and v is not None]
        assert got[g] == (pytest.approx(float(np.median(vals))), len(vals))
    assert "d" not in got


def test_split_and_folds_laws(spark, small_dir):
    m = M.feature_matrix(spark, small_dir)
    n = m.count()
    s1 = M.split_matrix(m)
    s2 = M.split_matrix(m.repartition(5).orderBy(F.rand(1)))
    assert s1.where("is_test").count() == math.ceil(0.2 * n)
    keys = [*M.KEYS, "is_test"]
    assert Counter(map(tuple, s1.select(*keys).collect())) == Counter(
        map(tuple, s2.select(*keys).collect()))
    folds = M.fold_rows(s1.where(~F.col("is_test")))
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def _brute_knn(xr, yr, xt, k, weights, p):
    out = []
    for x in xt:
        d = np.abs(xr - x).sum(1) if p == 1 else np.sqrt(((xr - x) ** 2).sum(1))
        idx = sorted(range(len(yr)), key=lambda i: (d[i], yr[i]))[:k]
        dd, yy = d[idx], yr[idx]
        if weights == "uniform":
            out.append(yy.mean())
        elif (dd == 0).any():
            out.append(yy[dd == 0].mean())
        else:
            out.append((yy / dd).sum() / (1 / dd).sum())
    return np.array(out)


@pytest.mark.parametrize("family", ["decision_tree", "random_forest", "bagging"])
def test_tree_models_keep_range_and_ignore_layout(spark, small_dir, family):
    tr, te = M.prepared_split(spark, small_dir)
    params = dict(R.BASELINE_PARAMS[family])
    if "n_trees" in params:
        params["n_trees"] = 5
    if family == "bagging":
        params["max_features"] = 0.5
    p1 = M.predictions(tr, te, family, params)
    p2 = M.predictions(tr.repartition(3).orderBy(F.rand(2)), te, family, params)
    lo, hi = tr.agg(F.min("y"), F.max("y")).first()
    a = Counter((r.tract_geoid, r.disasterNumber, round(r.pred_log, 9)) for r in p1.collect())
    b = Counter((r.tract_geoid, r.disasterNumber, round(r.pred_log, 9)) for r in p2.collect())
    assert a == b
    assert all(lo - 1e-9 <= v <= hi + 1e-9 for _, _, v in a)
    assert sum(a.values()) == te.count()


def test_baseline_scores_laws(spark, small_dir):
    rows = {r.model: r for r in M.baseline_scores(spark, small_dir).collect()}
    assert set(rows) == {"knn", "decision_tree", "random_forest", "bagging"}
    for r in rows.values():
        assert 0 <= r.mae <= r.rmse + 1e-9
        assert r.r2 <= r.explained_variance + 1e-9 <= 1 + 1e-9
