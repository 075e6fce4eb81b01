"""Join helpers.

Which side of a join is broadcast is left to Spark, which decides from measured sizes at
run time and splits skewed partitions of the joins that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mark_join(left: DataFrame, keys_df: DataFrame, on: list[tuple[Column, str]], flag: str) -> DataFrame:
    """Add a 0/1 byte ``flag`` telling whether each left row's key is in ``keys_df``.

    ``on`` pairs a left-side expression with a key column of ``keys_df``. The keys
    are made distinct first, so the join never multiplies left rows.
    """
    names = [name for _, name in on]
    keys = keys_df.select(*names).where(
        F.lit(True) if not names else F.expr(" AND ".join(f"`{n}` IS NOT NULL" for n in names))
    ).distinct().withColumn("__hit", F.lit(1))
    tmp = [f"__k{i}" for i in range(len(on))]
    left2 = left.select("*", *[expr.alias(t) for (expr, _), t in zip(on, tmp)])
    renamed = keys.select(*[F.col(n).alias(t) for n, t in zip(names, tmp)], "__hit")
    joined = left2.join(renamed, on=tmp, how="left")
    return joined.withColumn(flag, F.coalesce(F.col("__hit"), F.lit(0)).cast("byte")).drop("__hit", *tmp)
