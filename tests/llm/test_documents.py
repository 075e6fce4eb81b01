"""Operators on documents, against brute-force versions and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from galeworks.llm import (contamination, language, near_duplicates, packing, quality, sharding, toxicity)
from galeworks.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, key string, place int"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def edited(rng: random.Random, text: list[str], edits: int) -> list[str]:
    out = list(text)
    for at in rng.sample(range(len(out)), edits):
        out[at] = "changed"
    return out


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows, nulls, blanks, and columns with internal names."""
    rng = random.Random(3)
    base = [words(rng, 120) for _ in range(12)]
    texts = [" ".join(t) for t in base]
    texts += [" ".join(edited(rng, base[i % 4], 1)) for i in range(20)] + [texts[5]] * 6
    texts += [None, None, "", " \n ", "one", "\n".join(texts[6:9]), "x " * 9000]
    rows = [(i, t, "en", None, None, "r", None, i) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, texts[1], None, "s", 1, None, "k", None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_counts(text: str | None) -> Counter:
    found = (text or "").split()
    return Counter(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else Counter()


def test_near_duplicates_match_brute_force(docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            a, b = shingle_counts(rows[i][1]), shingle_counts(rows[j][1])
            shared, total = sum((a & b).values()), sum((a | b).values())
            if (rows[i][1] or "") == (rows[j][1] or "") or (total and shared >= 0.8 * total):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    want = Counter()
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[i]]
        want[doc_id, min((x for x in ids if x is not None), default=None), len(ids)] += 1
    found = near_duplicates.duplicate_classes(docs).collect()
    assert Counter((r["doc_id"], r["class_id"], r["class_size"]) for r in found) == want
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))


def test_near_copies_meet_among_documents_with_a_common_passage(spark):
    rng = random.Random(21)
    passage, rows = words(rng, 170), []
    for i in range(400):
        # The two documents of a pair share the passage and a third of their own words.
        own = words(rng, 30)
        rows += [(2 * i, " ".join(passage + own)), (2 * i + 1, " ".join(passage + own[:10] + words(rng, 20)))]
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["class_id"]) for r in found} == {(i, i - i % 2) for i in range(800)}


def test_rare_shingles_bring_alike_texts_together_but_not_a_whole_family(spark):
    rng = random.Random(8)
    base, rows = list(range(200)), []
    for i in range(150):
        # Every other text has a third of its shingles to itself; the others lack a few of the common ones.
        own = [1000 * (i + 1) + j for j in range(70)] if i % 2 else []
        rows.append((i, i, rng.sample(base, 200 - len(own) - (0 if own else rng.randint(5, 20))) + own))
    keys = near_duplicates.rare_shingles(spark.createDataFrame(rows, "text_id long, group long, items array<long>"))
    held = {}
    for r in keys.collect():
        held.setdefault(r["text_id"], {})[r["key"]] = r["rest"]
    assert set(held) == set(range(0, 150, 2))
    for a in held:
        for b in held:
            x, y = set(rows[a][2]), set(rows[b][2])
            most = max((min(held[a][key], held[b][key]) for key in held[a].keys() & held[b].keys()), default=0)
            assert len(x & y) <= most or len(x & y) < near_duplicates.SIMILARITY * len(x | y)


def test_a_repeated_shingle_leaves_the_others_as_they_are():
    items = np.array([5, 9, 5, 7, 5], np.uint64)
    found = near_duplicates.labelled(items).tolist()
    assert len(set(found)) == 5 and found[:2] + [found[3]] == [5, 9, 7]


def test_bit_maps_rule_out_no_alike_pair(spark):
    rng = random.Random(11)
    rows, alike = [], []
    for n in [1, 4, 5, 30, 200, 3000] * 10:
        text = words(rng, n)
        other = edited(rng, text, rng.randint(0, 1 + n // 40)) if rng.random() < 0.8 else words(rng, n)
        items = [near_duplicates.shingles(np.array([zlib.crc32(w.encode()) for w in t], np.int64)) for t in (text, other)]
        alike.append(near_duplicates.similarity(*items) >= near_duplicates.SIMILARITY)
        rows.append((len(rows), *[(len(x), near_duplicates.shingle_map(x).tolist()) for x in items]))
    side = "struct<size:long,bits:array<long>>"
    table = spark.createDataFrame(rows, f"n long, a {side}, b {side}")
    passed = {r["n"] for r in table.where(near_duplicates.may_be_alike("a", "b")).collect()}
    assert any(alike) and {n for n, yes in enumerate(alike) if yes} <= passed
    assert len(passed) < len(rows)


def test_banded_alignment_is_the_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(200):
        a = [rng.randrange(6) for _ in range(rng.randint(1, 30))]
        b = [rng.randrange(6) for _ in range(rng.randint(1, 30))]
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert near_duplicates.shared_in_order(a, b, 40) == table[-1][-1]
    long = list(range(5000))
    assert near_duplicates.shared_in_order(long, long[30:] + [-1] * 30, 100) == 4970


def test_components_are_joined_without_broadcasts(spark):
    found = connected_components(spark.createDataFrame([(1, 2), (2, 3), (7, 5), (9, 9)], "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1), (3, 1), (5, 5), (7, 5)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_packing_is_whole_and_gapless(spark, docs):
    from tokenizers import Tokenizer
    vocabulary = packing.read_vocabulary()
    plain = Tokenizer.from_str(vocabulary)
    tricky = ["It's <|endoftext|> THEY'LL, x.y!? <|ENDOFTEXT|>", "İstanbul é é ½  \t\x1c a b", "a,'s b's.", "日本語 текст, ok."]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(tricky)], "doc_id long, text string")
    table = docs.select("doc_id", "text").unionByName(more)
    want = Counter()
    for doc_id, text in table.collect():
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start:start + 4096]
            want[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    packed = packing.pack_documents(table, vocabulary).collect()
    assert Counter(tuple(r)[:5] for r in packed) == want
    filled: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 4096
    assert len(filled) == -(-sum(r["length"] for r in packed) // 4096)
    packed = packing.pack_documents(more, vocabulary)
    joined = packing.packed_ids(more, packed, vocabulary).collect()
    assert sum(len(r["ids"]) for r in joined) == sum(r["length"] for r in packed.collect())


def test_plan_places_every_piece_once():
    rng = random.Random(1)
    for _ in range(50):
        counts = {rng.randint(1, 64): rng.randint(1, 40) for _ in range(12)}
        used: dict[int, list[tuple[int, int]]] = {}
        plan = packing.plan_sequences(counts, 64).sort_values(["length", "rank"])
        for length, rows in plan.groupby("length"):
            edges = [*rows["rank"], counts[length]]
            for row, end in zip(rows.itertuples(), edges[1:]):
                for i in range(end - row.rank):
                    used.setdefault(row.sequence + i // row.each, []).append((row.offset + i % row.each * length, length))
        for parts in used.values():
            parts.sort()
            assert [p[0] for p in parts] == [sum(x[1] for x in parts[:i]) for i in range(len(parts))]
            assert sum(p[1] for p in parts) <= 64
        assert sum(map(len, used.values())) == sum(counts.values())


def test_quality_counts_match_brute_force(docs):
    found = {(r["doc_id"], r["n_words"]): r for r in quality.judge_quality(docs).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        own = (text or "").split()
        runs = Counter(tuple(own[i:i + 8]) for i in range(len(own) - 7))
        again = {j for i in range(len(own) - 7) if runs[tuple(own[i:i + 8])] > 1 for j in range(i, i + 8)}
        row = found[doc_id, len(own)]
        assert (row["word_chars"], row["n_repeat_words"]) == (sum(map(len, own)), len(again))
        assert row["base_failed"] == (len(own) < 20 or 100 * len(again) > 30 * len(own))


def test_shards_are_stable_and_gapless(docs):
    rows = sharding.shard_documents(docs, 5).collect()
    assert len(rows) == docs.count()
    for shard in range(5):
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert all(r["grown_shard"] in (r["shard"], 5) for r in rows)
    keys = np.arange(100_000, dtype=np.int64) * 7919
    counts = np.bincount(sharding.jump_shards(keys, 16))
    assert len(counts) == 16 and counts.min() > 5500 and counts.max() < 7000


def test_leaks_are_found_with_edits(spark):
    rng = random.Random(2)
    item, other = " ".join(words(rng, 30)), " ".join(words(rng, 30))
    changed = item[:20] + item[22:60] + "q" + item[60:]
    text = " ".join(words(rng, 200))
    rows = [(1, f"{text} {item.upper()} {text}"), (2, f"{text}\n{changed} end"), (3, text), (4, None), (5, ""), (6, item[: len(item) // 2]), (1, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "short"), (7, item)], "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"], r["distance"]) for r in contamination.leaked_items(docs, benchmark).collect())
    assert found == [(1, 7, 0), (1, 7, 0), (2, 7, 3)]
    assert sorted(r["doc_id"] for r in contamination.drop_contaminated(docs, benchmark).collect()) == [3, 4, 5, 6]
    assert contamination.leaked_items(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_whatever_the_white_space(spark):
    rng = random.Random(6)
    own = words(rng, 40)
    item = " ".join(own)
    spread = "\n\n    ".join(" \t ".join(own[i:i + 8]) for i in range(0, 40, 8))
    before = "\u0130 \n\n  some\u00a0 words  "
    docs = spark.createDataFrame([(1, f"{before}{spread}  end"), (2, item.replace(" ", "  "))], "doc_id long, text string")
    found = contamination.leaked_items(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 7, 0, len(before), len(before) + len(spread)), (2, 7, 0, 0, len(item) + 39)]


def test_nearest_is_the_edit_distance():
    rng = random.Random(4)
    for _ in range(200):
        item = "".join(rng.choices("abc", k=rng.randint(1, 12)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 30)))
        row = list(range(len(item) + 1))
        best = None
        for char in text:
            old, row = row, [0]
            for i, own in enumerate(item):
                row.append(min(old[i] + (own != char), old[i + 1] + 1, row[i] + 1))
            best = row[-1] if best is None else min(best, row[-1])
        bits: dict[str, int] = {}
        for i, char in enumerate(item):
            bits[char] = bits.get(char, 0) | (1 << i)
        found = contamination.nearest(bits, len(item), text, len(item))
        assert (found and found[0]) == best


def test_languages_are_told_apart_on_held_out_rows(spark, small_dir, empty):
    found = language.document_languages(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 0.97 * len(found)
    model = language.fit_languages(spark.createDataFrame([(1, "hello there", "en"), (2, "guten tag", "de")], "doc_id long, text string, lang string"))
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0)
    assert model.predict("hello there")[0] == "en"
    assert language.keep_identified(empty).columns == empty.columns
    code = language.codewords(30)
    assert len({tuple(row) for row in code}) == 30


def test_swapping_group_names_does_not_change_scores(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        bad = i % 3 == 0
        group = "muslims" if bad and i % 2 == 0 else rng.choice(["muslims", "christians", "jews", ""]) if i % 5 == 0 else ""
        text = words(rng, 20) + [group] + (["awfulword"] if bad and i % 4 else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    plain, fair = toxicity.fit_toxicity(docs, penalty=0.0), toxicity.fit_toxicity(docs, penalty=100.0)
    gap = lambda m: abs(m.score("some muslims here") - m.score("some christians here"))
    assert gap(fair) < 0.3 * gap(plain)
    assert fair.score("awfulword there") > 0.5 > fair.score("the muslims there") and 0 <= fair.score(None) <= 1


def test_toxic_held_out_documents_are_found(spark, small_dir):
    found = toxicity.document_toxicity(spark, small_dir).join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id").collect()
    assert sum(r["predicted"] == r["toxic"] for r in found) >= 0.93 * len(found)
