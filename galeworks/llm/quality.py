"""Rule-based text quality: one table of thresholds compiled into one projection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeworks.llm.tables import read

# Frequent function words of the corpus languages; running text is never without them.
STOP_WORDS = ("the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "with", "be", "on", "this",
              "der", "die", "das", "und", "in", "den", "von", "zu", "mit", "sich", "auf", "ist", "nicht", "ein",
              "le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "qui", "en", "dans", "pour", "par",
              "el", "los", "las", "y", "que", "se", "del", "por", "con", "una", "su", "para", "es")
WINDOW = 8
SPACE = r"[\x20\x09-\x0D]"

# What is measured, and the least and most a kept text may have. None means no limit.
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "mean_word_length": (2.0, 14.0),
    "symbols_per_word": (None, 0.1),
    "shouts_per_word": (None, 0.1),
    "bars_per_word": (None, 0.1),
    "capital_share": (None, 0.4),
    "stop_word_share": (0.02, None),
    "stutter_share": (None, 0.2),
    "duplicate_line_share": (None, 0.4),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """How many words lie in runs of ``width`` words that occur twice or more in ``words``."""
    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("i"))))
        same = lambda ranked, x, i: x["run"].eqNullSafe(F.get(ranked, i)["run"])
        twice = let(placed, lambda ranked: F.filter(
            ranked, lambda x, i: same(ranked, x, i - 1) | same(ranked, x, i + 1)))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        new = let(starts, lambda at: F.transform(
            at, lambda x, i: F.least(F.lit(width), F.coalesce(x - F.get(at, i - 1), F.lit(width)))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    def of_runs(hashes: Column) -> Column:
        starts = F.when(F.size(hashes) >= width, F.sequence(F.lit(0), F.size(hashes) - width))
        runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))
        return let(runs, lambda r: F.when(r.isNull() | (F.size(F.array_distinct(r)) == F.size(r)), F.lit(0).cast("long"))
                   .otherwise(covered(r)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), of_runs)


def judge_quality(docs: DataFrame, thresholds: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Measure every row of ``docs`` (``doc_id``, ``text``) and decide whether to keep it.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` (too short or repetitive),
    ``kept``, and the ratios that the thresholds limit. A null text has no words and
    fails. Repeated rows are judged each.
    """
    thresholds = THRESHOLDS if thresholds is None else thresholds
    text = F.coalesce("text", F.lit(""))
    count = lambda pattern: F.char_length("text") - F.char_length(F.regexp_replace("text", pattern, ""))
    worded = F.filter(F.split("text", "\n"), lambda line: line.rlike(rf"[^\x20\x09-\x0D]"))
    measured = (
        docs.select("doc_id", text.alias("text"))
        .withColumn("words", F.filter(F.split("text", f"{SPACE}+"), lambda w: w != ""))
        .select("doc_id", F.size("words").cast("long").alias("n_words"),
                (F.char_length("text") - count(SPACE)).cast("long").alias("word_chars"),
                count(r"[#*$%&|<>]").cast("long").alias("n_symbols"),
                let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                repeated_words(F.col("words")).alias("n_repeat_words"),
                count("!").alias("shouts"), count(r"\|").alias("bars"), count(r"\p{Lu}").alias("capitals"),
                let(F.col("words"), lambda all_words: F.size(F.filter(
                    all_words, lambda w, i: w.eqNullSafe(F.get(all_words, i - 1))))).alias("stutters"),
                F.size(worded).alias("n_lines"),
                F.size(F.filter(F.transform("words", lambda w: F.lower(w)),
                                lambda w: w.isin(*dict.fromkeys(STOP_WORDS)))).alias("stop_words")))
    words = F.greatest("n_words", F.lit(1))
    ratios = {
        "mean_word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "shouts_per_word": F.col("shouts") / words,
        "bars_per_word": F.col("bars") / words,
        "capital_share": F.col("capitals") / F.greatest("word_chars", F.lit(1)),
        "stop_word_share": F.col("stop_words") / words,
        "stutter_share": F.col("stutters") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    passes = F.lit(True)
    for name, (least, most) in thresholds.items():
        if least is not None:
            passes &= ratios[name] >= least
        if most is not None:
            passes &= ratios[name] <= most
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & passes).alias("kept"),
                           *[ratios[name].alias(name) for name in thresholds])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    return judge_quality(read(spark, data_dir, "documents"))
