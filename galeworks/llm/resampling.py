"""Importance resampling: draw the documents that read most like a target corpus.

Every word falls into one of a fixed number of buckets. A bucket's gain tells how much more
often its words occur in the target texts than in the corpus, and a document weighs the sum
of its words' gains. Random noise of the right shape added to the weights makes taking the
highest scores a draw without replacement in proportion to the weights. The lowest score
that still gets in is found by a distributed quickselect over counts, and only the documents
drawn are sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galeworks.llm.tables import read, written
from galeworks.llm.terms import term_column

BUCKETS = 10_000
SEED = 2024
LEAST_WORDS = 20
PERCENT = 10
# Pivots drawn in each round of the selection; n of them cut the range to about 1 / n.
PIVOTS = 16


def bucket(word: Column, buckets: int = BUCKETS) -> Column:
    """The bucket of a word, from a checksum of its UTF-8 bytes."""
    return (F.crc32(word) % buckets).cast("int")


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """How many words of ``text`` fall into each bucket; one number for each bucket."""
    found = (docs.select(F.explode(F.transform(term_column("text"), lambda w: bucket(w, buckets))).alias("bucket"))
             .groupBy("bucket").count().collect())
    counts = {r["bucket"]: r["count"] for r in found}
    return [counts.get(b, 0) for b in range(buckets)]


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """A thousand times the log of how much likelier each bucket is in the target.

    One word more is counted in each bucket, so that no bucket is impossible.
    """
    in_corpus, in_target = sum(corpus) + len(corpus), sum(target) + len(target)
    return [math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus, target)]


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """A thousand times a Gumbel value that only the seed and the id decide.

    A null id counts as the word ``null``.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("null"))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def scored_documents(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight`` and ``score`` of every row of ``docs``."""
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    # Spark evaluates this once, to a constant array.
    listed = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<long>")
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), term_column("text").alias("words"))
    weight = F.aggregate("words", F.lit(0).cast("long"), lambda total, w: total + F.get(listed, bucket(w, buckets)))
    return (words.select("doc_id", F.size("words").cast("long").alias("n_features"), weight.alias("weight"))
            .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))


def kth_smallest(keys: DataFrame, k: int, pivots: int = PIVOTS) -> tuple[int, ...]:
    """The ``k``-th smallest row of ``keys`` (from 1), a table of numbers without equal rows.

    Each round draws random rows of the range that is left as pivots, counts exactly how many
    rows come before each, and goes on between two neighbouring pivots. Only pivots and counts
    reach the driver, and the number of rounds grows with the logarithm of the table.
    """
    table = keys.select(F.struct(*keys.columns).alias("key"))

    def constant(row: tuple[int, ...]) -> Column:
        return F.struct(*[F.lit(value).cast("long").alias(name) for value, name in zip(row, keys.columns)])

    left, passed, step = table, 0, 0
    low = high = None
    while True:
        step += 1
        drawn = left.agg(*[F.min_by("key", F.xxhash64("key", F.lit(step), F.lit(i))) for i in range(pivots)]).first()
        rows = sorted({tuple(row) for row in drawn if row is not None})
        if not rows:
            raise ValueError(f"fewer than {k} rows")
        before = left.agg(*[F.count_if(F.col("key") < constant(row)) for row in rows]).first()
        start = passed
        for row, smaller in zip(rows, before):
            place = start + smaller + 1
            if place == k:
                return row
            if place > k:
                high = row
                break
            low, passed = row, place
        left = table
        if low is not None:
            left = left.where(F.col("key") > constant(low))
        if high is not None:
            left = left.where(F.col("key") < constant(high))


def numbered(ordered: DataFrame, purpose: str, out: str) -> DataFrame:
    """``ordered``, a table just sorted, with the place of each row from 1 in column ``out``.

    Sorting leaves one range of rows in each partition. Rows are numbered inside their
    partition, and each partition starts where the ones before it ended.
    """
    placed = written(ordered.withColumn("place", F.monotonically_increasing_id()), purpose)
    placed = placed.withColumn("part", F.shiftright("place", 33))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    starts = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.col("place") - F.shiftleft("part", 33)
    return placed.join(F.broadcast(starts), "part").withColumn(out, F.col("before") + inside + 1).drop("place", "part", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by importance.

    Returns every row of ``docs`` (``doc_id``, ``text``) with ``n_features`` (its words),
    ``weight``, ``score`` and ``rank``, which counts the documents drawn from 1 by falling
    score; for the others it is null. Equal scores are ranked by the smaller doc_id, null
    ids last. ``target`` needs a ``text``; null texts have no words. Repeated rows take part
    each, an empty table gives an empty result, and other columns are ignored.
    """
    scored = written(scored_documents(docs, target, buckets, seed).withColumn("row", F.monotonically_increasing_id()), "scored-documents")
    order = [(-F.col("score")).alias("falling"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.col("row")]
    keys = scored.where(F.col("n_features") >= least_words).select(*order)
    draw = percent * keys.count() // 100
    if not draw:
        return scored.drop("row").withColumn("rank", F.lit(None).cast("long"))
    last = F.struct(*[F.lit(value).cast("long").alias(name) for value, name in zip(kth_smallest(keys, draw), keys.columns)])
    drawn = keys.where(F.struct(*keys.columns) <= last).orderBy(*keys.columns)
    ranks = numbered(drawn, "drawn-documents", "rank").select("row", "rank")
    return scored.join(ranks, "row", "left").drop("row")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts."""
    return resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
