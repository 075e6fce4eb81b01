"""Near-duplicate documents by Order MinHash and banded alignment.

A document is its sequence of five-word shingles. Order MinHash draws, for each of
several random orders, the few smallest occurrence-labelled shingles and keeps them in
text order, so two documents agree on a sketch only if they share those shingles in the
same order. Documents that agree on a sketch are first compared with one member of that
sketch's bucket, which joins large groups at little cost. Buckets that still mix groups, for
instance through a passage that many documents have, are searched for the rest: two alike
documents of different groups always share one of their rarest shingles, and all documents
that do are compared, unless a comparison with one of them has joined them already. A bit map of each text's shingles rules out pairs that cannot be alike,
and a banded alignment of the shingle sequences decides on the others. Linked documents form
classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeworks.llm.components import connected_components
from galeworks.llm.memory import release_memory
from galeworks.llm.tables import read, sent_if_small, written

WORDS = 5
SIMILARITY = 0.8
# Two documents at the least similarity miss each other in all sketches once in 5,000 times.
SKETCHES = 12
DRAWN = 3
# 64-bit words in a text's bit map of shingles.
MAP_WORDS = 8

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (multiply and fold, wrapping around)."""
    x = (x ^ (x >> np.uint64(32))) * _SPREAD
    return x ^ (x >> np.uint64(29))


def shingles(words: np.ndarray, width: int = WORDS) -> np.ndarray:
    """Hashes of every run of ``width`` words; a shorter text is one shingle."""
    words = words.view(np.uint64)
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(width, len(words))):
        out = _mix(out * np.uint64(3) + words[i:i + n])
    return out


def labelled(items: np.ndarray) -> np.ndarray:
    """The shingles with repeats told apart by their occurrence number, so that all are distinct."""
    order = np.argsort(items, kind="stable")
    ranked = items[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    if first.all():
        return items
    places = np.arange(len(items))
    occurrence = places - np.maximum.accumulate(np.where(first, places, 0))
    out = items.copy()
    out[order] = np.where(first, ranked, _mix(ranked + occurrence.astype(np.uint64)))
    return out


def order_sketches(items: np.ndarray, sketches: int = SKETCHES, drawn: int = DRAWN) -> np.ndarray:
    """One hash for each sketch: the ``drawn`` smallest labelled shingles in text order."""
    items = labelled(items)
    seeds = _mix(np.arange(1, sketches + 1, dtype=np.uint64) * _SPREAD)
    orders = _mix(items[None, :] ^ seeds[:, None])
    k = min(drawn, len(items))
    picked = np.sort(np.argpartition(orders, k - 1, axis=1)[:, :k], axis=1)
    out = seeds
    for i in range(k):
        out = _mix(out * np.uint64(3) + items[picked[:, i]])
    return out.view(np.int64)


def shingle_map(items: np.ndarray) -> np.ndarray:
    """A bit for every shingle hash; a bit that another text lacks is a shingle it lacks."""
    found = np.zeros(64 * MAP_WORDS, bool)
    found[items % np.uint64(64 * MAP_WORDS)] = True
    return np.packbits(found).view(np.int64)


def may_be_alike(a: str, b: str) -> Column:
    """Whether two texts, structs of ``size`` and ``bits``, can share enough shingles.

    Never false for texts as similar as ``SIMILARITY``; long texts fill their bit maps and
    pass more often than short ones.
    """
    def held(x: str, y: str) -> Column:
        lacking = [F.bit_count(F.col(f"{x}.bits")[i].bitwiseAND(F.bitwise_not(F.col(f"{y}.bits")[i])))
                   for i in range(MAP_WORDS)]
        return F.col(f"{x}.size") - sum(lacking[1:], lacking[0])

    total = F.col(f"{a}.size") + F.col(f"{b}.size")
    return F.least(held(a, b), held(b, a)) * (1 + SIMILARITY) >= SIMILARITY * total - 1e-6


def shared_in_order(a: list[int], b: list[int], band: int) -> int:
    """Length of the longest common subsequence of ``a`` and ``b`` within ``band``.

    Only matches at most ``band`` places (plus the length of a block of rows) off the
    diagonal count. Each row of the alignment is one step on a whole number whose zero
    bits mark where the common subsequence grows; only the bits inside the band are
    touched.
    """
    block = max(64, band)
    state = (1 << len(a)) - 1
    for top in range(0, len(b), block):
        low, high = max(0, top - band), min(len(a), top + block + band)
        if low >= high:
            break
        where: dict[int, int] = {}
        for i in range(low, high):
            where[a[i]] = where.get(a[i], 0) | (1 << (i - low))
        full = (1 << (high - low)) - 1
        part = (state >> low) & full
        for x in b[top:top + block]:
            hit = part & where.get(x, 0)
            if hit:
                part = ((part + hit) | (part - hit)) & full
        state ^= (((state >> low) & full) ^ part) << low
    return len(a) - state.bit_count()


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared over all shingles of two sequences, counting only those in the same order.

    Exact from ``least`` up; below it the value may be off, but stays below.
    """
    total = len(a) + len(b)
    if not len(a) or not len(b) or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    # The shared shingles in any order are a bound that is quick to get.
    a_kinds, a_counts = np.unique(a, return_counts=True)
    b_kinds, b_counts = np.unique(b, return_counts=True)
    _, in_a, in_b = np.intersect1d(a_kinds, b_kinds, assume_unique=True, return_indices=True)
    bound = int(np.minimum(a_counts[in_a], b_counts[in_b]).sum())
    if bound < least * (total - bound):
        return bound / (total - bound)
    # At similarity s, s * total / (1 + s) shingles are shared; the rest bounds the drift.
    band = int(total - 2 * least * total / (1 + least)) + 1
    common = shared_in_order(a.tolist(), b.tolist(), band)
    return common / (total - common)


def _hashed_words(docs: DataFrame) -> DataFrame:
    """``text_id`` and the hashes of the text's words; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    found = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    return docs.select(F.xxhash64(text).alias("text_id"), F.col("doc_id"),
                       F.transform(found, lambda w: F.xxhash64(w)).alias("words"))


def _arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    ends, values = column.offsets.to_numpy(), column.values.to_numpy()
    for start, end in zip(ends[:-1], ends[1:]):
        yield values[start:end]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [order_sketches(shingles(w)) if len(w) else np.empty(0, np.int64) for w in _arrays(batch["words"])]
        yield pa.RecordBatch.from_arrays([batch["text_id"], batch["doc_id"], pa.array(keys, pa.list_(pa.int64()))],
                                         ["text_id", "doc_id", "keys"])
        # Workers live on after this stage; what they no longer need goes back.
        release_memory()


def _mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = [shingles(w) for w in _arrays(batch["words"])]
        yield pa.RecordBatch.from_arrays(
            [batch["text_id"], batch["words"], pa.array([len(x) for x in items], pa.int64()),
             pa.array([shingle_map(x) for x in items], pa.list_(pa.int64()))], ["text_id", "words", "size", "bits"])
        release_memory()


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = [labelled(shingles(w)).view(np.int64) for w in _arrays(batch["words"])]
        yield pa.RecordBatch.from_arrays([batch["text_id"], batch["group"], pa.array(items, pa.list_(pa.int64()))],
                                         ["text_id", "group", "items"])
        release_memory()


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [similarity(shingles(x), shingles(y)) >= SIMILARITY
                for x, y in zip(_arrays(batch["words_a"]), _arrays(batch["words_b"]))]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
        release_memory()


def _mixed(keyed: DataFrame, key: str) -> DataFrame:
    """The rows of ``keyed`` whose ``key`` has members of several groups."""
    several = keyed.groupBy(key).agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select(key)
    return keyed.join(several, key, "left_semi")


def _shared_buckets(rows: DataFrame) -> DataFrame:
    """``key``, ``text_id`` and the smallest text_id, ``low``, of buckets with several texts."""
    keyed = rows.select("text_id", F.explode("keys").alias("key"))
    several = keyed.groupBy("key").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high")).where("low <> high")
    return written(keyed.join(several.select("key", "low"), "key").distinct(), "shared-buckets")


def _texts(docs: DataFrame, rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Words, number of shingles and their bit map for each text of ``wanted``."""
    # One document stands for all copies of its text.
    chosen = written(rows.groupBy("text_id").agg(F.min("doc_id").alias("first_id")).join(wanted, "text_id"), "chosen")
    words = (_hashed_words(docs).join(sent_if_small(chosen, chosen), "text_id")
             .where(F.col("doc_id").eqNullSafe(F.col("first_id")))
             .select("text_id", "words").dropDuplicates(["text_id"]))
    return written(words.mapInArrow(_mapped, "text_id long, words array<long>, size long, bits array<long>"), "shared-texts")


def rare_shingles(listed: DataFrame) -> DataFrame:
    """Keys that any two alike texts of different groups share: ``key``, ``rest``, ``text_id`` and ``group``.

    ``listed`` has ``text_id``, ``group`` and the labelled shingles, ``items``. Shingles of a
    single group come first, then rarer ones. Alike texts have so many shingles in common that
    in this order one of them is among the first ones of both. A text with enough shingles
    that no other group has gets no keys. ``rest`` counts the text's shingles from the key on:
    if the key is the first one that two texts share, they have no more than that in common.
    """
    size = F.size("items")
    first = (size - F.ceil(SIMILARITY * size - 1e-6) + 1).cast("int")
    single = listed.select("text_id", "group", size.alias("size"), first.alias("first"), F.explode("items").alias("key"))
    several = (single.groupBy("key").agg(F.count("*").alias("texts"), F.min("group").alias("low"), F.max("group").alias("high"))
               .where("low <> high").select("key", "texts"))
    found = (single.join(several, "key").groupBy("text_id", "group", "size", "first")
             .agg(F.sort_array(F.collect_list(F.struct("texts", "key"))).alias("found")))
    left = F.col("first") - F.col("size") + F.size("found")
    return (found.where(left > 0).select("text_id", "group", F.size("found").alias("several"), F.posexplode(F.slice("found", F.lit(1), left)).alias("at", "own"))
            .select("own.key", (F.col("several") - F.col("at")).alias("rest"), "text_id", "group"))


def _grouped(table: DataFrame, links: DataFrame) -> DataFrame:
    """``table`` with the group of each text by ``links``; a text without links is its own."""
    groups = connected_components(links).toDF("text_id", "group")
    return table.join(groups, "text_id", "left").withColumn("group", F.coalesce("group", "text_id"))


def _keyed_by_rare_shingles(shared: DataFrame, texts: DataFrame, links: DataFrame) -> DataFrame:
    """``rare_shingles`` of the texts in buckets that mix groups, with their sizes and bit maps."""
    apart = _mixed(_grouped(shared.select("key", "text_id"), links), "key").select("text_id", "group").distinct()
    listed = written(texts.select("text_id", "words").join(apart, "text_id")
                     .mapInArrow(_listed, "text_id long, group long, items array<long>"), "listed-shingles")
    return written(_mixed(rare_shingles(listed), "key").join(texts.drop("words"), "text_id"), "rare-shingles")


def _met(ones: DataFrame, others: DataFrame) -> DataFrame:
    """Texts ``one`` and ``other`` with a common ``key`` that are in different groups and may be alike.

    Alike texts are found at least by the first key that they share.
    """
    enough = F.least("one.rest", "other.rest") * (1 + SIMILARITY) >= SIMILARITY * (F.col("one.size") + F.col("other.size")) - 1e-6
    return (ones.toDF("key", "one").join(others.toDF("key", "other"), "key")
            .where("one.group <> other.group").where(enough).where(may_be_alike("one", "other")))


def _links(met: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of the texts ``one`` and ``other`` that are alike by alignment."""
    ids = F.col("one.text_id"), F.col("other.text_id")
    pairs = met.select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b")).distinct()
    words = texts.select("text_id", "words")
    return written(written(pairs, "candidates").join(words.toDF("a", "words_a"), "a").join(words.toDF("b", "words_b"), "b")
                   .mapInArrow(_alike, "a long, b long"), "links")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """The near-duplicate class of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_id`` (a hash of the text), ``class_id`` (the smallest
    doc_id of the class), ``class_size`` (its rows) and ``keeper_text`` (the text_id of
    the row to keep). Equal texts always share a class, among them null and empty ones,
    which count as the same text. A row with a null doc_id belongs to its class like any
    other, and class_id is null only if no row of the class has an id. Repeated rows
    count each time. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = written(_hashed_words(docs).mapInArrow(_sketch, "text_id long, doc_id long, keys array<long>"), "sketches")
    shared = _shared_buckets(rows)
    found = _texts(docs, rows, shared.select("text_id").distinct())
    marks = found.select("text_id", F.struct("text_id", "size", "bits").alias("own"))
    # The member with the smallest id is mostly the same one in all of a text's buckets.
    firsts = shared.where("low <> text_id").select("low", "text_id").distinct()
    links = _links(firsts.join(marks.toDF("low", "one"), "low").join(marks.toDF("text_id", "other"), "text_id")
                   .where(may_be_alike("one", "other")), found)
    keyed = _keyed_by_rare_shingles(shared, found, links)
    # One member drawn for each key comes first, a different one for most keys, which joins
    # large groups again; few pairs are left for the whole comparison.
    own = F.struct("text_id", "group", "size", "bits", "rest").alias("own")
    held = keyed.select("key", own)
    drawn = held.groupBy("key").agg(F.min(F.struct(F.xxhash64("key", "own.text_id").alias("order"), "own")).alias("least"))
    links = links.unionByName(_links(_met(drawn.select("key", "least.own"), held), found))
    held = written(_mixed(_grouped(keyed.drop("group"), links), "key").select("key", own), "still-mixed")
    links = links.unionByName(_links(_met(held, held).where("one.text_id < other.text_id"), found))
    groups = connected_components(links)
    texts = rows.groupBy("text_id").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"))
    placed = (texts.join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
              .withColumn("component", F.coalesce("component", "text_id")))
    first = F.min(F.struct(F.col("least_id").isNull().alias("unknown"), "least_id", "text_id"))
    classes = (placed.groupBy("component")
               .agg(first.alias("keeper"), F.sum("copies").alias("class_size"))
               .select("component", F.col("keeper.least_id").alias("class_id"),
                       F.col("keeper.text_id").alias("keeper_text"), "class_size"))
    return (rows.select("text_id", "doc_id").join(placed.select("text_id", "component"), "text_id")
            .join(classes, "component").select("doc_id", "text_id", "class_id", "class_size", "keeper_text"))


def _keeps() -> Column:
    """Whether a row of ``duplicate_classes`` is the one its class keeps."""
    return F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_id") == F.col("keeper_text"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, the one with the smallest doc_id.

    Keeps every column. Of rows with equal id and text one stays.
    """
    rows = duplicate_classes(docs).groupBy(F.xxhash64("doc_id", "text_id").alias("key"))
    listed = written(rows.agg(F.first(_keeps()).alias("kept"), F.count("*").alias("copies"))
                     .where("not kept or copies > 1"), "near-duplicates")
    key = F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))))
    keyed = docs.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    single = keyed.join(sent_if_small(listed.select("key"), listed), "key", "left_anti")
    repeated = listed.where("kept").select("key")
    first = keyed.join(sent_if_small(repeated, listed), "key").dropDuplicates(["key"])
    return single.unionByName(first).select("row.*")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate class and whether it is the one to keep."""
    found = duplicate_classes(read(spark, data_dir, "documents"))
    return found.select("doc_id", "class_id", "class_size", _keeps().alias("kept"))
