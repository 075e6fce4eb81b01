"""Byte-level BPE encoding and decoding through a sentencepiece model made from a rank file.

A rank file lists byte strings in the order in which they are merged. The same vocabulary
is written down as a sentencepiece BPE model: every byte becomes one letter, a piece scores
the less the later its rank, and text is not normalised. Texts are cut by the vocabulary's
split pattern, and each different part is encoded once. Decoding looks the pieces up again
and turns their letters back into bytes.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from sentencepiece import SentencePieceProcessor

from galeworks.llm.memory import release_memory
from galeworks.llm.tables import read

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How a text is cut before merging: contractions, letters, digits, signs and white space.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space before a space (a few signs more do no harm), and a word with the white space before it.
SPACES = r"[\s\x0B\x1C-\x1F\x85\p{Z}] "
SPACED = regex.compile(r"\s*\S+|\s+")
# A worker forgets the pieces it has met when they take more characters than this.
KNOWN_CHARACTERS = 12_000_000
TEXTS_AT_ONCE = 2_000

def as_letters(raw: bytes) -> str:
    """One letter for each byte: the one with the byte's number, for 0 the one after them all."""
    return raw.decode("latin-1").replace("\0", "\u0100")


def as_bytes(letters: str) -> bytes:
    """The inverse of ``as_letters``."""
    return letters.replace("\u0100", "\0").encode("latin-1")


def read_model(path: str | None = None) -> bytes:
    """A sentencepiece model with the ranks of a ``.tiktoken`` file as its ids.

    ``path`` defaults to the multilingual vocabulary in ``$TOKENIZER_DIR``. The model takes
    about a megabyte and travels with the tasks, so executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    return bpe_model(ranks)


def bpe_model(ranks: dict[bytes, int]) -> bytes:
    """The serialised model; ``ranks`` must count from 0 without gaps and hold every byte."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    pieces = sorted(ranks, key=ranks.__getitem__)
    if [ranks[p] for p in pieces] != list(range(len(pieces))) or any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError("ranks must count from 0 without gaps and hold every single byte")
    kinds = proto.ModelProto.SentencePiece
    model = proto.ModelProto()
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=as_letters(piece), score=-rank, type=kinds.NORMAL)
    # The library asks for an unknown piece; no text contains one, since every byte is known.
    model.pieces.add(piece="<unk>", score=0, type=kinds.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


def pieces(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The texts, cut where white space begins: different pieces, the place of each text's pieces
    among them, and where each text's pieces end.

    No part of the split pattern reaches over such a place, so pieces can be encoded on
    their own. Most words recur with the same signs around them.
    """
    if pc.any(pc.match_substring_regex(texts, SPACES)).as_py():
        cut = pa.array([SPACED.findall(text) for text in texts.to_pylist()], pa.list_(pa.string()))
        found = cut.flatten().dictionary_encode()
        return found.dictionary.to_pylist(), found.indices.to_numpy(), cut.offsets.to_numpy()[1:]
    cut = pc.split_pattern(texts, " ")
    found, offsets = cut.flatten().dictionary_encode(), cut.offsets.to_numpy()
    words, places = found.dictionary.to_pylist(), found.indices.to_numpy().copy()
    # All but a text's first word have a space before them.
    starts = offsets[:-1]
    firsts, own = np.unique(places[starts], return_inverse=True)
    places[starts] = len(words) + own
    return [" " + word for word in words] + [words[i] for i in firsts], places, offsets[1:]


class Codec:
    """Encodes and decodes Arrow arrays with one model."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.parts = regex.compile(PARTS)
        self.pieces = pa.array([as_bytes(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size() - 1)], pa.binary())
        self.known: dict[str, bytes] = {}
        self.characters = 0

    def _learn(self, new: list[str]) -> None:
        """Store the ids of pieces of text as little-endian 32-bit numbers."""
        parts = list(map(self.parts.findall, new))
        letters = [part if part.isascii() and "\0" not in part else as_letters(part.encode())
                   for part in chain.from_iterable(parts)]
        # One call for many parts: each call starts a thread.
        ids = self.model.encode(letters, num_threads=1)
        ends = np.cumsum([0, *map(len, ids)])[np.cumsum([0, *map(len, parts)])] * 4
        stored = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        ends = ends.tolist()
        self.known.update(zip(new, [stored[start:end] for start, end in zip(ends, ends[1:])]))
        self.characters += sum(map(len, new))

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; null counts as empty."""
        lengths, values = [np.zeros(1, np.int64)], []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            cut, places, ends = pieces(pc.fill_null(texts.slice(start, TEXTS_AT_ONCE), ""))
            if self.characters > KNOWN_CHARACTERS:
                self.known, self.characters = {}, 0
            self._learn([piece for piece in cut if piece not in self.known])
            found = list(map(self.known.__getitem__, cut))
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            values.append(ids.take(pa.array(places)).flatten())
            lengths.append(np.diff(np.concatenate([[0], np.cumsum(sizes[places])])[ends], prepend=0))
        ends = np.cumsum(np.concatenate(lengths))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays([pa.array([], pa.int32()), *values]))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for; null counts as empty."""
        ids = pc.fill_null(ids, pa.scalar([], ids.type))
        ends = np.cumsum(np.concatenate([[0], pc.list_value_length(ids).to_numpy(zero_copy_only=False)]))
        pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.pieces.take(ids.flatten()))
        return pc.binary_join(pieces, b"")


@functools.lru_cache(maxsize=1)
def codec(model: bytes) -> Codec:
    """The worker's codec, kept from task to task."""
    return Codec(model)


def encoder(model: bytes) -> Callable[[Column | str], Column]:
    """A column function from texts to lists of token ids (``array<int>``).

    Whole texts are encoded, without special tokens: their spellings are ordinary text.
    A null or empty text has no ids.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        out = codec(model).encode(texts)
        release_memory()
        return out

    return encode


def decoder(model: bytes) -> Callable[[Column | str], Column]:
    """A column function from lists of token ids to the ``binary`` they stand for.

    Any list of ids can be decoded; one that was cut may end within a character, so the
    result is bytes and not text. A null or empty list gives no bytes.
    """
    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        out = codec(model).decode(ids)
        release_memory()
        return out

    return decode


@F.arrow_udf(BinaryType())
def packed_numbers(ids: pa.Array) -> pa.Array:
    """Each list's ids as little-endian unsigned 32-bit numbers in a row."""
    return pa.array([x.values.to_numpy().astype("<u4").tobytes() for x in ids], pa.binary())


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs`` (``doc_id``, ``text``).

    Repeated rows are encoded each, an empty table gives an empty result, and other columns
    are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), encoder(model)("text").alias("ids"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the decoded bytes.

    A training run compares them with its own to see that both tokenise alike.
    """
    model = read_model()
    encoded = encode_documents(read(spark, data_dir, "documents"), model)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(packed_numbers("ids"), 256).alias("ids_sha256"),
                          F.sha2(decoder(model)("ids"), 256).alias("decoded_sha256"))
