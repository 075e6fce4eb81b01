"""Byte-level BPE, importance resampling and ranked search against plain versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken

from galeworks.llm import byte_bpe, resampling, search

SCHEMA = "doc_id long, text string, ids string, row string, score string, rank string, length string"


@pytest.fixture(scope="module")
def docs(spark):
    """Words of very different frequency, copies, nulls, blanks and odd characters."""
    rng = random.Random(5)
    kinds = [f"{rng.choice('abcñéж')}{i}" for i in range(300)]
    texts = [" ".join(rng.choices(kinds, [1 / (i + 1) for i in range(300)], k=rng.randint(1, 90))) for _ in range(400)]
    texts += [texts[0]] * 30 + [texts[1].upper()] * 3
    texts += [None, "", "  \n\t ", "?!", "a" * 20_000, "ab " * 5000, "x\x00y z  İ '", "<|endoftext|> don't I'LL 12³ 😀👩‍👩‍👧 \r\n\r\n  end  "]
    rows = [(i * 7 % 1000, t, "i", "r", "s", None, "l") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], rows[3], (None, texts[2], *[None] * 5)], SCHEMA).cache()


@pytest.fixture(scope="module")
def items(spark, docs):
    texts = [r["text"] for r in docs.limit(12).collect()]
    rows = [(i, t) for i, t in enumerate(texts)] + [(50, None), (51, ""), (52, "nowhere"), (53, "A1 a1, A1"), (0, texts[0])]
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_terms(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=byte_bpe.PARTS, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_another_library_and_decode_to_the_text(docs, tokenizer):
    model = byte_bpe.read_model()
    encoded = byte_bpe.encode_documents(docs, model)
    rows = encoded.withColumn("text", byte_bpe.decoder(model)("ids")).collect()
    want = Counter((r["doc_id"], tuple(tokenizer.encode_ordinary(r["text"] or "")), (r["text"] or "").encode()) for r in docs.collect())
    assert Counter((r["doc_id"], tuple(r["ids"]), bytes(r["text"])) for r in rows) == want


def test_random_characters_are_encoded_alike(tokenizer):
    rng = random.Random(1)
    ranges = [(0, 0x80), (0x80, 0x250), (0x370, 0x530), (0x2000, 0x2100), (0x3040, 0x30FF), (0x1F600, 0x1F650)]
    codec, texts = byte_bpe.Codec(byte_bpe.read_model()), []
    for _ in range(3000):
        text = "".join(chr(rng.randrange(*rng.choice(ranges))) if rng.random() < 0.6 else rng.choice("  \n'\x1c") for _ in range(rng.randint(0, 40)))
        texts.append(text)
    assert codec.encode(pa.array(texts)).to_pylist() == [tokenizer.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("texts", [["a b a", "b a b b", "", " a"], ["a  b a", "\u3000 b", "", "a b"]])
def test_each_piece_of_text_is_listed_once(texts):
    found, places, ends = byte_bpe.pieces(pa.array(texts))
    starts = [0, *ends[:-1]]
    assert ["".join(found[i] for i in places[start:end]) for start, end in zip(starts, ends)] == texts
    assert len(found) <= 6 and len(set(found)) == len(found)


def test_ranks_with_gaps_or_missing_bytes_are_refused():
    single = {bytes([b]): b for b in range(256)}
    assert byte_bpe.bpe_model(single)
    for ranks in ({**single, b"ab": 300}, {b"a": 0}):
        with pytest.raises(ValueError):
            byte_bpe.bpe_model(ranks)


def test_no_documents_give_no_tokens(empty):
    assert byte_bpe.encode_documents(empty, byte_bpe.read_model()).collect() == []


def plain_resampling(docs: list, target: list) -> Counter:
    def buckets(text):
        return [zlib.crc32(w.encode()) % 10_000 for w in plain_terms(text)]

    corpus, wanted = (Counter(b for text in texts for b in buckets(text)) for texts in ([t for _, t in docs], target))
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (wanted.total() + 10_000))))
            for b in range(10_000)}
    rows = []
    for doc_id, text in docs:
        own = buckets(text)
        name = "null" if doc_id is None else doc_id
        h = int(hashlib.sha256(f"2024:{name}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        rows.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = able[:len(able) * 10 // 100]
    return Counter((*r, i + 1) for i, r in enumerate(drawn)) + (Counter((*r, None) for r in rows) - Counter((*r, None) for r in drawn))


def test_resampling_equals_a_plain_version(docs, items):
    found = resampling.resample(docs, items)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    want = plain_resampling([(r["doc_id"], r["text"]) for r in docs.collect()], [r["text"] for r in items.collect()])
    assert Counter(tuple(r) for r in found.collect()) == want


def test_nothing_to_draw(empty, docs, items):
    assert resampling.resample(empty, items).collect() == []
    few = docs.limit(9)
    assert {r["rank"] for r in resampling.resample(few, empty).collect()} == {None}


def test_selection_finds_every_place(spark):
    rng = random.Random(2)
    rows = [(rng.randint(0, 5), i) for i in range(300)]
    keys = spark.createDataFrame(rows, "a long, b long").cache()
    for k in (1, 2, 150, 299, 300):
        assert resampling.kth_smallest(keys, k, pivots=3) == sorted(rows)[k - 1]
    with pytest.raises(ValueError):
        resampling.kth_smallest(keys, 301)


def plain_search(docs: list, items: list, best: int) -> set:
    texts = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    texts = [(doc_id, own) for doc_id, own in texts if own]
    documents, total = len(texts), sum(own.total() for _, own in texts)
    holders = Counter(term for _, own in texts for term in own)
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, own in texts:
            m = 10 + 90 * own.total() * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in set(plain_terms(text)) & own.keys())
            scores.append((-score, doc_id is None, doc_id))
        out |= {(item_id, i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(scores)[:best]) if score}
    return out


@pytest.mark.parametrize("blocks", [1, 7])
def test_search_equals_a_plain_version(docs, items, blocks):
    rows, asked = ([tuple(r)[:2] for r in t.collect()] for t in (docs, items))
    found = search.search(docs.repartition(blocks), items).collect()
    assert {tuple(r) for r in found} == plain_search(rows, asked, 10)
    assert len(found) == len({(r["item_id"], r["rank"]) for r in found})


def test_search_without_documents_or_queries(docs, empty, items):
    assert search.search(empty, items).collect() == []
    assert search.search(docs, items.limit(0)).collect() == []
