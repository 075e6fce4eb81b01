"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier over hashed character
trigrams predicts each bit, and the language whose codeword loses least against all
predictions, weighted by how reliable each bit is, wins. A text that is about as close
to a second codeword is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeworks.llm.tables import read

BUCKETS = 2048
ROWS_PER_LANGUAGE = 600
UNKNOWN = "und"
CLEAR = 0.6
LETTER = regex.compile(r"\p{L}")
# ASCII characters other than letters count as spaces.
_PLAIN = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_shares(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams; the vector has length 1."""
    raw = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_PLAIN) + b"  ", np.uint8).astype(np.uint32)
    joined = (raw[:-2] << np.uint32(16)) | (raw[1:-1] << np.uint32(8)) | raw[2:]
    joined = joined[joined & np.uint32(0xFFFF) != 0x2020]  # runs of spaces tell nothing
    hashed = (joined * np.uint32(2654435761)) >> np.uint32(21)
    counts = np.bincount(hashed, minlength=BUCKETS)
    return np.sqrt(counts / max(1, len(joined)), dtype=np.float32)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A matrix of 1 and -1, a row for each language, with rows far apart.

    Up to six languages get every way of splitting them in two; more get the best of
    many random matrices with ten columns for each doubling of their number.
    """
    if languages < 2:
        return np.ones((languages, 1), np.float32)
    if languages <= 6:
        splits = np.arange(1, 2 ** (languages - 1))
        bits = (splits[None, :] >> np.arange(languages)[:, None]) & 1
        return (1 - 2 * bits).astype(np.float32)
    draw = np.random.default_rng(seed)
    best, distance = None, -1.0
    for _ in range(200):
        code = draw.choice([-1.0, 1.0], (languages, int(np.ceil(10 * np.log2(languages)))))
        nearest = (code.shape[1] - (code @ code.T - 2 * code.shape[1] * np.eye(languages)).max()) / 2
        if nearest > distance and (np.abs(code.sum(0)) < languages).all():
            best, distance = code, nearest
    return best.astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def chances(self, x: np.ndarray) -> np.ndarray:
        """For each row of trigram shares, how far each codeword beats the others (sums to 1)."""
        margins = x @ self.weights + self.bias
        losses = np.logaddexp(0, -margins[:, None, :] * self.code[None, :, :]) @ self.trust
        odds = np.exp(losses.min(1, keepdims=True) - losses)
        return odds / odds.sum(1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not LETTER.search(text):
            return UNKNOWN, 0.0
        chances = self.chances(trigram_shares(text)[None, :])[0]
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def fit_bits(x: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 300) -> LanguageModel:
    """Fit one logistic classifier for each bit of the codewords, all at once."""
    code = codewords(len(languages))
    target = (code[labels] + 1) / 2
    share = (1 / (np.bincount(labels)[labels] * len(languages)))[:, None].astype(np.float32)
    weights, bias = np.zeros((x.shape[1], code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    held, held_bias = weights, bias
    for step in range(steps):
        error = (1 / (1 + np.exp(-np.clip(x @ held + held_bias, -30, 30))) - target) * share
        after, after_bias = held - 4 * (x.T @ error + 1e-5 * held), held_bias - 2 * error.sum(0)
        ahead = step / (step + 3)
        held, held_bias = after + ahead * (after - weights), after_bias + ahead * (after_bias - bias)
        weights, bias = after, after_bias
    right = (np.sign(x @ weights + bias) == code[labels]) * share
    return LanguageModel(languages, code, weights, bias, np.maximum(2 * right.sum(0) - 1, 0.01).astype(np.float32))


def fit_languages(labelled: DataFrame, rows: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``rows`` rows of each language of ``labelled`` (``doc_id``, ``text``, ``lang``).

    The rows are drawn by a hash of their text and read whole, copies once. Rows without a language or
    a letter are left out; without any row left, every text is of unknown language.
    """
    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "x": [trigram_shares(t) for t in batch["text"]]})

    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], *[np.zeros((0, 0))] * 4)
    parts = 1_000_000
    chance = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(int(parts * min(1.0, rows / n)) + 1)) for lang, n in sizes.items()])
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(parts)) < chance).dropDuplicates(["lang", "text"])
    table = sample.mapInPandas(shares, "lang string, x array<float>").toArrow().to_pandas()
    # The rows arrive in no fixed order; sorted, the same rows give the same model.
    table["key"] = [v.tobytes() for v in table["x"]]
    table = table.sort_values(["lang", "key"])
    languages = sorted(table["lang"].unique())
    labels = np.searchsorted(languages, table["lang"])
    return fit_bits(np.stack(table["x"].to_list()).astype(np.float32), labels, languages)


def language_of(model: LanguageModel, text: str = "text") -> Column:
    """A column with ``lang_pred``, ``score`` and ``ambiguous`` for a text column."""
    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [model.predict(t) for t in texts]
        return pd.DataFrame({"lang_pred": [f[0] for f in found], "score": [f[1] for f in found],
                             "ambiguous": [f[0] != UNKNOWN and f[1] < CLEAR for f in found]})

    return predict(text)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is known and unambiguous, with all columns.

    The model learns from the ``lang`` column of the same rows. If no row names a
    language, nothing can be told and all rows with a letter stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_of(model)
    return docs.where((found["lang_pred"] != UNKNOWN) & ~found["ambiguous"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    ``held_out`` marks the third of all ids that is never learned from.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score", "found.ambiguous")
