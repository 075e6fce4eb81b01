"""Feature-table reports, stand-in audits and the master table against SQL statements of them."""

from __future__ import annotations

import pytest
from galeworks.operators.quantiles import box_stats, bucket_by_quartiles


def test_quartile_buckets_share_ties(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 5]] +
                               [("b", float(v)) for v in [0, 0, 0, 0, 5]], "g string, v double")
    out = bucket_by_quartiles(df, ["g"], "v").collect()
    got = {g: sorted(r.bucket for r in out if r.g == g) for g in "ab"}
    assert got == {"a": [1, 1, 2, 3, 4], "b": [1, 1, 1, 1, 4]}


def test_box_stats_whiskers_and_outliers(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 100]], "g string, v double")
    r = box_stats(df, ["g"], "v").first()
    assert (r.q1, r.median, r.q3) == (2.0, 3.0, 4.0)
    assert (r.whisker_low, r.whisker_high, r.outliers) == (1.0, 4.0, 1)
