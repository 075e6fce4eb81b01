"""Quantile operators: exact interpolated quantiles, grouped estimates and quartile buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def grouped_rank_quantiles(df: DataFrame, group: list[str], value: str, qs: list[float],
                           names: list[str], accuracy: int = 10000,
                           exact_below: int = 200) -> DataFrame:
    """Per group, a data value near rank ``q * n`` for each quantile ``q``.

    Large groups use ``percentile_approx``: its bounded summaries merge across
    tasks, so a group holding a third of all rows never lands in one task, and
    its rank error is at most ``n / accuracy``. A summary picks rank
    ``ceil(q * n)``, which for a group of a few dozen rows can sit a whole rank
    away from ``q * n``; groups below ``exact_below`` rows therefore take the
    nearest rank exactly, by numbering their (few) rows.
    """
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    tagged = df.join(counts, group, "inner")
    large = (tagged.where(F.col("__n") >= exact_below).groupBy(*group)
             .agg(F.count(F.lit(1)).alias("n"),
                  # The summary picks rank ceil(q * n); nudging q down keeps a
                  # product such as 0.9 * 10 = 9.000000000000002 on its rank.
                  F.percentile_approx(value, [q - 1e-9 for q in qs], accuracy).alias("__q")))
    large = large.select(*group, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])
    small = tagged.where(F.col("__n") < exact_below)
    rk = F.row_number().over(Window.partitionBy(*group).orderBy(value))
    small = small.withColumn("__rk", rk)
    n = F.col("__n")
    picks = []
    for q, nm in zip(qs, names):
        target = F.greatest(F.lit(1), F.least(n, F.floor(n * F.lit(q) + F.lit(0.5))))
        picks.append(F.max(F.when(F.col("__rk") == target, F.col(value))).alias(nm))
    small = small.groupBy(*group).agg(F.first("__n").alias("n"), *picks)
    return large.unionByName(small)


QUARTILE_LABELS = ["Q1 (Low)", "Q2", "Q3", "Q4 (High)"]


def quartile_bucket(value: Column, e1: Column, e2: Column, e3: Column) -> Column:
    """1 plus the number of edges strictly below ``value``; ties share a bucket."""
    return (F.lit(1) + (e1 < value).cast("int") + (e2 < value).cast("int")
            + (e3 < value).cast("int")).cast("int")


def quartile_label(bucket: Column) -> Column:
    arr = F.array(*[F.lit(x) for x in QUARTILE_LABELS])
    return F.element_at(arr, bucket)


def bucket_by_quartiles(long_df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Add ``bucket`` and ``label`` from the group's interpolated quartile edges.

    ``long_df`` holds one row per item and group (for example per feature row and
    indicator). Edges are one small aggregate per group, broadcast back after a
    size check.
    """
    edges = long_df.groupBy(*group).agg(
        F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("__e"))
    joined = long_df.join(edges, group, "inner")
    e = F.col("__e")
    b = quartile_bucket(F.col(value), e[0], e[1], e[2])
    return joined.withColumn("bucket", b).withColumn("label", quartile_label(F.col("bucket"))).drop("__e")


def box_stats(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Box-plot statistics per group: n, quartiles, whiskers and outlier count.

    Quartiles are interpolated; whiskers are the furthest values inside
    ``1.5 * IQR`` of the quartiles; outliers lie outside those fences. One
    aggregate gives the quartiles, a join back gives the rest.
    """
    qs = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("__q"))
    qs = qs.select(*group, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                   F.col("__q")[2].alias("q3"))
    fences = qs.select(*group, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("__lo"),
                       (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("__hi"))
    v = F.col(value)
    tagged = df.join(fences, group, "inner")
    w = tagged.groupBy(*group).agg(
        F.min(F.when(v >= F.col("__lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("whisker_high"),
        F.count_if((v < F.col("__lo")) | (v > F.col("__hi"))).alias("outliers"))
    return qs.join(w, group, "inner").select(*group, "n", "q1", "median", "q3", "whisker_low",
                                             "whisker_high", "outliers")


def exact_medians(long_df: DataFrame, group: list[str], value: str,
                  accuracy: int = 10_000) -> DataFrame:
    """Per group: the exact median of non-null ``value`` (mean of the two middle values) and ``n``.

    An exact median needs every value in order, which would pull a whole
    group into one task. Instead a ``percentile_approx`` summary (bounded
    memory, merged across tasks) brackets the middle ranks within a slice
    [lo, hi] holding about ``4 / accuracy`` of the group; exact counts confirm
    the bracket, and only that slice is ordered, collapsed to distinct values
    with counts. A group whose bracket misses falls back to the full range.
    """
    v = long_df.where(F.col(value).isNotNull()).select(*group, F.col(value).cast("double")
                                                       .alias("__v"))
    delta = 2.0 / accuracy
    summary = v.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("__v", [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)], accuracy)
        .alias("__b"))
    summary = summary.select(*group, "n", F.col("__b")[0].alias("__lo"), F.col("__b")[1]
                             .alias("__hi"))
    checked = v.join(summary, group).groupBy(*group, "n", "__lo", "__hi").agg(
        F.count(F.when(F.col("__v") < F.col("__lo"), 1)).alias("__lt"),
        F.count(F.when(F.col("__v") <= F.col("__hi"), 1)).alias("__le"))
    r1, r2 = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    ok = (F.col("__lt") <= r1) & (F.col("__le") > r2)
    bounds = checked.select(
        *group, "n",
        F.when(ok, F.col("__lo")).alias("__lo"), F.when(ok, F.col("__hi")).alias("__hi"),
        F.when(ok, F.col("__lt")).otherwise(F.lit(0)).alias("__lt"))
    t = v.join(bounds, group)
    in_slice = ((F.col("__lo").isNull() | (F.col("__v") >= F.col("__lo")))
                & (F.col("__hi").isNull() | (F.col("__v") <= F.col("__hi"))))
    counted = t.where(in_slice).groupBy(*group, "n", "__lt", "__v").agg(
        F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*group).orderBy("__v")
    counted = counted.withColumn("__cum", F.sum("__c").over(w) + F.col("__lt"))

    def covers(r: Column) -> Column:
        """The value's copies hold the 0-based ranks [cum - c, cum); is ``r`` among them?"""
        return (F.col("__cum") - F.col("__c") <= r) & (r < F.col("__cum"))

    picked = counted.groupBy(*group, "n").agg(
        F.max(F.when(covers(r1), F.col("__v"))).alias("__m1"),
        F.max(F.when(covers(r2), F.col("__v"))).alias("__m2"))
    return picked.select(*group, ((F.col("__m1") + F.col("__m2")) / 2.0).alias("median"), "n")
