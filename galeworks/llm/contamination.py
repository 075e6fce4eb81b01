"""Benchmark items that leaked into documents, found with a budget of edits.

An item of which at most ``k`` characters were changed still holds at least one of any
``k + 1`` pieces unchanged. All pieces of all items are searched for at once with an
Aho-Corasick automaton, and Myers' bit-parallel algorithm then measures the edit distance
around each hit.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeworks.llm.memory import release_memory
from galeworks.llm.tables import read

EDITS = 0.05
LEAST_CHARS = 20
BLOCK_CHARS = 8_000_000
# White space of any script, in a form that Python and Spark read alike.
SPACE = r"[\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
RESIZED = re.compile(SPACE + "{2,}|\u0130")


def plain(text: str) -> tuple[str, Callable[[int], int]]:
    """Lower case with each run of white space as one space, and where a place was in ``text``."""
    starts, shifts = [0], [0]
    for run in RESIZED.finditer(text):
        # The capital dotted I is the one letter that grows in lower case.
        shrunk = -1 if run[0] == "\u0130" else len(run[0]) - 1
        starts.append(run.start() - shifts[-1] + 1)
        shifts.append(shifts[-1] + shrunk)
    return re.sub(SPACE + "+", " ", text.lower()), lambda place: place + shifts[max(0, bisect_right(starts, place) - 1)]


def nearest(pattern: dict[str, int], length: int, text: str, budget: int) -> tuple[int, int] | None:
    """The least edit distance of a pattern to any part of ``text``, and where that part ends.

    ``pattern`` maps each character to the bits of its places. None if it is over budget.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    up, down, score, best = full, 0, length, None
    for end, char in enumerate(text, 1):
        same = pattern.get(char, 0)
        level = (((same & up) + up) ^ up) | same
        rise, fall = down | (full & ~(level | up)), up & level
        score += bool(rise & top) - bool(fall & top)
        rise, fall, either = rise << 1, fall << 1, same | down
        up, down = full & (fall | ~(either | rise)), full & rise & either
        if score <= budget and (best is None or score < best[0]):
            best = (score, end)
    return best


class Searcher:
    """Finds the items of one block of the benchmark in any text."""

    def __init__(self, items: list[tuple[int, str]], edits: float):
        self.items: list[tuple[int | None, str, int, dict[str, int]]] = []
        found: dict[str, list[tuple[int, int]]] = {}
        for number, (item_id, text) in enumerate(items):
            budget = int(edits * len(text))
            bits: dict[str, int] = {}
            for i, char in enumerate(text):
                bits[char] = bits.get(char, 0) | (1 << i)
            self.items.append((item_id, text, budget, bits))
            cuts = [i * len(text) // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                found.setdefault(text[start:end], []).append((number, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in found.items():
            self.pieces.add_word(piece, (len(piece), places))
        if found:
            self.pieces.make_automaton()

    def search(self, text: str | None) -> list[tuple[int | None, int, int, int]]:
        """``(item_id, distance, start, end)`` of each item in the text, where it fits best.

        ``start`` is exact for an unchanged item and otherwise off by at most the budget.
        """
        if not text or not self.items:
            return []
        text, place = plain(text)
        best: dict[int, tuple[int, int, int]] = {}
        tried: dict[int, int] = {}
        for last, (size, places) in self.pieces.iter(text):
            for number, offset in places:
                item_id, item, budget, bits = self.items[number]
                start = last - size + 1 - offset
                # The window of an earlier hit covers hits that would start the same.
                if best.get(number, (1,))[0] == 0 or tried.get(number) == start:
                    continue
                tried[number] = start
                low = max(0, start - budget)
                if text.startswith(item, max(0, start)):
                    best[number] = (0, start, start + len(item))
                elif hit := nearest(bits, len(item), text[low:start + len(item) + budget], budget):
                    end = low + hit[1]
                    if hit[0] < best.get(number, (budget + 1,))[0]:
                        best[number] = (hit[0], max(0, end - len(item)), end)
        return [(self.items[n][0], distance, place(start), place(end - 1) + 1) for n, (distance, start, end) in sorted(best.items())]


def _search(items: list[tuple[int | None, str]], edits: float) -> Callable[[str | Column], Column]:
    """A function of a text column that lists the given items found in each text."""
    @F.pandas_udf("array<struct<item_id:long,distance:int,start:long,end:long>>")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        searcher = Searcher(items, edits)
        for batch in texts:
            yield pd.Series([[dict(zip(("item_id", "distance", "start", "end"), hit)) for hit in searcher.search(t)]
                             for t in batch], dtype=object)
            # Workers live on after this stage; what they no longer need goes back.
            del batch
            release_memory()

    return search


def _searches(benchmark: DataFrame, edits: float) -> Iterator[Callable[[str | Column], Column]]:
    """A function of a text column for each block of benchmark items.

    A block has a bounded number of characters, so it may travel to every task however
    large the benchmark is; each block means one more pass over the documents.
    """
    text = F.trim(F.regexp_replace(F.lower("text"), SPACE + "+", " "))
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), text.alias("text"))
             .where(F.char_length("text") >= LEAST_CHARS).distinct())
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    for block in range(blocks):
        own = [(r["item_id"], r["text"]) for r in items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block)
               .orderBy("item_id", "text").collect()]

        yield _search(own, edits)


def leaked_items(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """Every benchmark item found in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``distance`` (edits) and the place in the text,
    ``start`` and ``end``. Up to ``edits`` times an item's length may differ, besides case
    and white space. Items under ``LEAST_CHARS`` characters prove nothing and are not
    searched. A null or empty text, or an empty benchmark, gives no rows; repeated rows
    are reported each.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, distance int, start long, end long")
    for search in _searches(benchmark, edits):
        hits = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(search("text")).alias("hit"))
        found = found.unionByName(hits.select("doc_id", "hit.*"))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all columns."""
    for search in _searches(benchmark, edits):
        docs = docs.where(F.size(search(F.col("text"))) == 0)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark items found in all documents."""
    return leaked_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
