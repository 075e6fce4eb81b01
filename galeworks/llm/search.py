"""Ranked search of documents for many queries at once, term at a time.

One pass over the texts writes an index: for every document its length and how often it
holds each term that a query asks for. The index is then searched in blocks of documents.
For each query a block adds up scores term by term, the rarest first. Once all terms that
are left could not lift a new document to the block's k-th best score so far, no further
documents are taken up, and only those that can still get there are scored to the end. The
best of all blocks are ranked in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galeworks.llm.memory import release_memory
from galeworks.llm.tables import read, written
from galeworks.llm.terms import term_column, term_lists

BEST = 10
# How far a document's length tempers the count of a term, in percent.
LENGTH_SHARE = 90


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id`` and ``term`` for each different term of each query."""
    return queries.select("item_id", F.explode(term_column("text")).alias("term")).distinct()


def index_documents(docs: DataFrame, terms: list[str]) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``length`` (its terms), ``held`` and ``times``.

    ``held`` lists the places in ``terms`` of those that the text holds, and ``times`` how
    often it holds each. Texts without any term are left out.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(terms, pa.large_string())
        for batch in batches:
            lists = term_lists(batch["text"])
            found = lists.flatten().dictionary_encode()
            kinds = pc.index_in(found.dictionary, value_set=wanted).fill_null(-1).to_numpy()
            filled = pc.not_equal(found.dictionary, "").to_numpy(zero_copy_only=False)
            words = found.indices.to_numpy()
            owner = np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy())
            length = np.bincount(owner, filled[words] if len(words) else None, len(batch)).astype(np.int64)
            asked = kinds[words] >= 0 if len(words) else np.zeros(0, bool)
            pairs, times = np.unique(owner[asked] * len(terms) + kinds[words[asked]], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(batch) + 1) * len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(length), pa.ListArray.from_arrays(ends, pa.array(pairs % len(terms), pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))],
                ["doc_id", "length", "held", "times"]).filter(pa.array(length > 0))
            release_memory()

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(index, "doc_id long, length long, held array<int>, times array<int>"))


def best_in_block(terms: np.ndarray, weights: np.ndarray, postings: list[tuple[np.ndarray, np.ndarray]],
                  ids: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of a query's ``best`` documents in a block, and their scores.

    ``postings`` has for each term the documents that hold it and what one unit of the
    term's weight adds there; ``terms`` come rarest first. ``ids`` has the documents' ids,
    which order equal scores.
    """
    gains = [postings[t][1] * w for t, w in zip(terms, weights)]
    # The most that this term and all later ones can add to a document.
    bounds = np.cumsum([g.max(initial=0) for g in gains][::-1])[::-1]
    scores = np.zeros(len(ids), np.int64)

    def kth() -> int:
        return int(np.partition(scores, -best)[-best]) if len(ids) >= best else 0

    alive = None
    for i, t in enumerate(terms):
        holders = postings[t][0]
        if alive is None and i and bounds[i] < (least := kth()):
            # No new document can get in, and of the others only these still can.
            alive = scores + bounds[i] >= least
        if alive is None:
            scores[holders] += gains[i]
        else:
            kept = alive[holders]
            scores[holders[kept]] += gains[i][kept]
    if alive is not None:
        scores[~alive] = 0
    found = np.flatnonzero(scores >= max(1, kth()))
    found = found[np.lexsort((ids[found], -scores[found]))][:best]
    return found, scores[found]


def search(docs: DataFrame, queries: DataFrame, best: int = BEST, length_share: int = LENGTH_SHARE) -> DataFrame:
    """The ``best`` rows of ``docs`` (``doc_id``, ``text``) for each of ``queries``.

    ``queries`` has ``item_id`` and ``text``, and all of it is held by every task, so it
    must be a stated set and not a table that grows with the documents. Returns
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores are ranked by the
    smaller doc_id, null ids last. Only documents that share a term with a query are ranked
    for it. Queries with one item_id count as one text, and null or empty ones find nothing.
    Repeated documents are ranked each. Other columns are ignored.
    """
    wanted: dict[int | None, list[str]] = {}
    for row in query_terms(queries).collect():
        wanted.setdefault(row["item_id"], []).append(row["term"])
    terms = sorted({t for own in wanted.values() for t in own})
    index = written(index_documents(docs, terms), "search-index")
    total = index.agg(F.count("*").alias("documents"), F.sum("length").alias("terms")).first()
    counted = {r["term"]: r["count"] for r in index.select(F.explode("held").alias("term")).groupBy("term").count().collect()}
    holders = np.array([counted.get(t, 0) for t in range(len(terms))], np.int64)
    weights = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    place = {t: i for i, t in enumerate(terms)}
    items = []
    for item_id, own in wanted.items():
        own = np.array([place[t] for t in own])
        own = own[np.lexsort((own, holders[own]))]
        items.append((item_id, own[holders[own] > 0]))

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("held", "times"))
            length = batch["length"].to_numpy()
            ids = batch["doc_id"].fill_null(2**63 - 1).to_numpy()
            tempered = 100 - length_share + length_share * length * total["documents"] // total["terms"]
            owner = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["held"]).to_numpy())
            unit = 1_000_000_000 * times // (1000 * times + 8 * tempered[owner])
            order = np.argsort(held, kind="stable")
            cuts = np.searchsorted(held[order], np.arange(1, len(terms)))
            postings = list(zip(np.split(owner[order], cuts), np.split(unit[order], cuts)))
            for item_id, own in items:
                found, scores = best_in_block(own, weights[own], postings, ids, best)
                yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(found), pa.int64()), batch["doc_id"].take(pa.array(found)),
                                                  pa.array(scores)], ["item_id", "doc_id", "score"])
            release_memory()

    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (index.mapInArrow(block, "item_id long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
