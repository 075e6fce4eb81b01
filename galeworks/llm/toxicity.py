"""A toxicity classifier that does not hold group names against a text.

A logistic model over words and word beginnings learns from labelled documents. For
every document that names a group, a second version swaps the name for another one of
its kind, and training penalises any difference between the two scores. Being about one
group rather than another then cannot make a text toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeworks.llm.tables import read, written

# Group names that may stand for each other in a sentence.
IDENTITIES = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("immigrants", "refugees", "natives", "foreigners"), ("disabled", "blind", "deaf"), ("old", "young"),
)
SWAPS = {name: names[(i + 1) % len(names)] for names in IDENTITIES for i, name in enumerate(names)}

TRAINING_ROWS = 20_000
FEATURES = 512
LEAST_ROWS = 3
SWAP_PENALTY = 10.0
SHRINKAGE = 1e-3
STEM = 4
WORD = re.compile(r"\w+")


def features(text: str) -> set[str]:
    """The different words of a text, and the first letters of its longer words."""
    words = set(WORD.findall(text.lower()))
    return words | {f"{w[:STEM]}*" for w in words if len(w) > STEM}


def swapped(text: str) -> str | None:
    """The text with each group name replaced by another of its kind; None if it has none."""
    changed = WORD.sub(lambda m: SWAPS.get(m[0].lower(), m[0]), text)
    return changed if changed != text else None


@dataclass
class ToxicityModel:
    places: dict[str, int]
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found = features(text or "")
        total = self.bias + sum(self.weights[self.places[f]] for f in found & self.places.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_weights(x: np.ndarray, y: np.ndarray, changes: np.ndarray, penalty: float = SWAP_PENALTY,
                steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic weights and bias; ``changes`` holds feature differences under swaps.

    Both classes weigh the same in the loss, whatever their numbers. Accelerated
    gradient steps on the mean loss, plus the mean squared score change times
    ``penalty``, plus shrinkage.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    changes = np.hstack([changes, np.zeros((len(changes), 1), np.float32)])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())).astype(np.float32)
    curve = lambda m, w: float(np.linalg.norm(m * np.sqrt(w)[:, None], 2) ** 2) if len(m) else 0.0
    even = np.full(len(changes), 2 * penalty / max(1, len(changes)), np.float32)
    rate = 1 / (0.25 * curve(x, share) + curve(changes, even) + SHRINKAGE)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        error = (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) * share
        slope = x.T @ error + changes.T @ (even * (changes @ ahead)) + SHRINKAGE * np.append(ahead[:-1], 0)
        after = (ahead - rate * slope).astype(np.float32)
        ahead = after + step / (step + 3) * (after - w)
        w = after
    return w[:-1].astype(float), float(w[-1])


def drawn_by_id(table: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``table``, or all if it has fewer, by a hash of their ``doc_id``."""
    parts = 1_000_000
    share = min(1.0, rows / max(1, table.count()))
    return table.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < math.ceil(parts * share))


def fit_toxicity(labelled: DataFrame, rows: int = TRAINING_ROWS, kept: int = FEATURES,
                 penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Fit on about ``rows`` rows of ``labelled`` (``doc_id``, ``text``, ``toxic`` 0 or 1).

    The rows are drawn by a hash of their id, equal ones once. The ``kept`` features that tell the classes
    apart best stay in the model, out of those found in ``LEAST_ROWS`` rows or more.
    Without any labelled row every text scores one half.
    """
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "features": [sorted(features(t)) for t in batch["text"]],
                                "other": [sorted(features(t)) if (t := swapped(text)) else None for text in batch["text"]]})

    drawn = (drawn_by_id(labelled.where("toxic in (0, 1)"), rows)
             .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
             .dropDuplicates())
    sample = written(drawn.repartition(32, "doc_id").mapInPandas(found, "toxic int, features array<string>, other array<string>"),
                     "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return ToxicityModel({}, np.zeros(0), 0.0 if not bad and not good else (20.0 if bad else -20.0))
    counts = (sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).where(F.col("all") >= LEAST_ROWS))
    # Squared difference of the two rates in units of its chance variation.
    rate = F.col("all") / (bad + good)
    apart = F.pow(F.col("bad") / bad - (F.col("all") - F.col("bad")) / good, 2) / (rate * (1.000001 - rate))
    places = {r["feature"]: i for i, r in enumerate(counts.orderBy(apart.desc(), "feature").limit(kept).collect())}

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pick = lambda names: [places[n] for n in names if n in places]
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "x": batch["features"].map(pick),
                                "other": batch["other"].map(lambda names: None if names is None else pick(names))})

    table = sample.mapInPandas(chosen, "toxic int, x array<int>, other array<int>").toArrow().to_pandas()
    x = np.zeros((len(table), len(places)), np.float32)
    for i, own in enumerate(table["x"]):
        x[i, own] = 1
    with_names = np.flatnonzero(table["other"].notna())
    changes = -x[with_names]
    for i, own in enumerate(table["other"].iloc[with_names]):
        changes[i, own] += 1
    weights, bias = fit_weights(x, table["toxic"].to_numpy(np.float32), changes, penalty)
    return ToxicityModel(places, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``score`` from 0 to 1, for whole texts; null is empty."""
    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in text], dtype="float64")

    return docs.select("doc_id", score("text").alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels.

    ``held_out`` marks the fifth of all ids whose labels are never learned from. Of
    several labels for one id, toxic wins.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    labels = (read(spark, data_dir, "labels").where(~held_out).where("toxic in (0, 1)")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    # About TRAINING_ROWS labels are drawn, so sending them to all tasks is safe.
    model = fit_toxicity(docs.join(F.broadcast(drawn_by_id(labels, TRAINING_ROWS)), "doc_id"))
    return (score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
