"""Best-fit packing of tokenised documents into fixed-length training sequences.

Documents are packed by length, not one by one: the driver sees only how many pieces
there are of each length (at most as many numbers as a sequence has tokens), plans all
sequences best-fit over those counts, and the pieces then take the planned places by
their rank among pieces of the same length.
"""

from __future__ import annotations

import functools
import os
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeworks.llm.memory import release_memory
from galeworks.llm.tables import read, with_slots, written

TOKENS = 4096
END_OF_TEXT = 1
VOCABULARY = "word_bpe_49k.json"
KNOWN_WORDS = 500_000
WORDS_AT_ONCE = 20_000
SLICE_BYTES = 4_000_000


class Encoder:
    """Token ids of many texts, encoding each distinct word once.

    The vocabulary splits text at white space and where letters end before punctuation,
    and ignores letter case, so a text's ids are the ids of such words in a row. Words
    met before are looked up; the store of known words is emptied when it is full.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.ids = np.concatenate([self.ids, np.array(found.ids, np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids end."""
        # Only spelled as they are can special tokens such as <|endoftext|> be told apart.
        lowered = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        spaced = pc.replace_substring_regex(pc.replace_substring(lowered, "\n", " "),
                                            r"([a-z])([.,;:!?#$%&*])", r"\1 \2")
        split = pc.split_pattern(spaced, " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.places) + len(distinct) > KNOWN_WORDS:
            self.forget()
        new = [w for w in distinct if w not in self.places]
        for start in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[start:start + WORDS_AT_ONCE])
        place = np.fromiter((self.places[w] for w in distinct), np.int64, len(distinct))
        place = place[words.indices.to_numpy(zero_copy_only=False)]
        first, lengths = self.starts[place], self.starts[place + 1] - self.starts[place]
        after = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(first - after[:-1], lengths) + np.arange(after[-1])]
        return ids, after[np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]


@functools.lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """The worker's encoder, kept from task to task."""
    return Encoder(vocabulary)


def token_arrays(texts: pa.Array, vocabulary: str) -> Iterator[np.ndarray]:
    """The ids of each text with the end-of-text id after them; null counts as empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    release_memory()
    while start < len(texts):
        used = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, used + SLICE_BYTES, "right")))
        ids, after = encoder(vocabulary).encode(pc.fill_null(texts.slice(start, stop - start), ""))
        for own in np.split(ids, after[:-1]):
            yield np.append(own, np.uint32(END_OF_TEXT))
        release_memory()
        start = stop


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's content; ``path`` defaults to the file in ``$TOKENIZER_DIR``.

    It is a few megabytes and travels with the tasks, so executors need no copy.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def token_pieces(docs: DataFrame, vocabulary: str, tokens: int = TOKENS, with_ids: bool = False) -> DataFrame:
    """Every document's pieces of at most ``tokens`` ids, in order.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, on request,
    the ``ids`` themselves. A null or empty text is one piece with the end-of-text id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), token_arrays(batch["text"], vocabulary)):
                for piece, start in enumerate(range(0, len(ids), tokens)):
                    part = ids[start:start + tokens].astype("<u4")
                    row = (doc_id, piece, start, len(part), zlib.crc32(part.tobytes()))
                    rows.append((*row, part.astype(np.int32)) if with_ids else row)
            names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            columns = list(zip(*rows)) or [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], tokens: int = TOKENS) -> pd.DataFrame:
    """Best-fit sequences for ``counts`` pieces of each length, longest first.

    A row covers pieces of one length whose ranks follow each other: from ``rank`` on,
    ``each`` of them go into every sequence from ``sequence`` on, the first at ``offset``.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    open_groups: dict[int, list[tuple[int, int]]] = {}  # by room left: first sequence, how many
    rooms: list[int] = []
    sequences = 0

    def keep(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in open_groups:
                rooms.insert(bisect_left(rooms, room), room)
            open_groups.setdefault(room, []).append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = open_groups[room].pop()
                if not open_groups[room]:
                    del open_groups[room], rooms[at]
            else:
                room, first, many = tokens, sequences, -(-left // (tokens // length))
                sequences += many
            each = room // length
            full = min(many, left // each)
            rest = min(left - full * each, each - 1) if full < many else 0
            rows.append((length, rank, each, first, tokens - room))
            keep(room - each * length, first, full)
            if rest:
                keep(room - rest * length, first + full, 1)
            keep(room, first + full + bool(rest), many - full - bool(rest))
            rank, left = rank + full * each + rest, left - full * each - rest
    return pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "offset"])


def pack_documents(docs: DataFrame, vocabulary: str, tokens: int = TOKENS) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``) into sequences of ``tokens`` ids.

    Returns one row for each piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. Sequences have no gaps. Only documents
    longer than a sequence are cut. Repeated rows are packed each; an empty table gives
    an empty result; other columns are ignored.
    """
    pieces = written(token_pieces(docs, vocabulary, tokens)
                     .withColumn("row", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, tokens)
    lengths = np.array(sorted(counts), np.int64)
    before = np.concatenate([[0], np.cumsum([counts[n] for n in lengths])]).astype(np.int64)
    # One number line of all ranks: lengths in order, ranks in order within a length.
    plan["at"] = before[np.searchsorted(lengths, plan["length"])] + plan["rank"]
    plan = plan.sort_values("at").astype("int64")
    starts, each, first, offset = (plan[c].to_numpy() for c in ("at", "each", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = before[np.searchsorted(lengths, length)] + rank.to_numpy()
        row = np.searchsorted(starts, at, "right") - 1
        nth, inside = np.divmod(at - starts[row], each[row])
        return pd.DataFrame({"sequence_id": first[row] + nth, "offset": offset[row] + inside * length.to_numpy()})

    return (with_slots(pieces, "length", "rank").withColumn("at", place("length", "rank"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"))


def packed_ids(docs: DataFrame, packed: DataFrame, vocabulary: str, tokens: int = TOKENS) -> DataFrame:
    """The token ids of every packed sequence: ``sequence_id`` and ``ids``, in order.

    ``packed`` is the plan made by ``pack_documents`` for the same ``docs``; documents
    need distinct ids here. A group is one sequence, so it is never large.
    """
    pieces = token_pieces(docs, vocabulary, tokens, with_ids=True).select("doc_id", "piece", "ids")
    parts = packed.select("doc_id", "piece", "sequence_id", "offset").join(pieces, ["doc_id", "piece"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), read_vocabulary())
