"""Document quality by weak supervision, without labels.

Rules look at counts of a text and vote good or bad, or abstain. How often each rule is right is
estimated by expectation-maximisation over all documents, and each
document is kept or dropped by the resulting probability that it is good. A rule that is often wrong
so counts for little, and no single rule has to be right. All counts are Spark's own functions; the
estimation needs only the number of documents per combination of votes.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault.llm.tables import corpus_table, settled
from seasonvault.llm.words import split_words

SPACE = r"[\x20\x09-\x0D]+"
BAD, ABSTAIN, GOOD = 0, 1, 2
TURNS = 50

# A word as running text has it: no capitals but for its first letter, with one mark at most behind it. Letters of
# scripts without case count as lower case; where words are not spaced, marks may also stand between them.
LETTERS = r"[\p{Ll}\p{Lm}\p{Lo}\p{M}\u200C\u200D]*+"
PLAIN_WORD = rf"(?<!\S)\p{{L}}{LETTERS}(?:[。，、；：？！]\p{{Lo}}{LETTERS})*+[.,;:?!。，、；：？！،؛؟۔।]?+(?!\S)"

# For each rule a value of a document, from where on it votes bad, and up to where it votes good.
# Rules without an upper bound for good texts only ever object.
RULES = {
    "prose": (lambda: 1 - F.col("n_plain") / F.col("n_words"), 0.3, 0.1),
    "short": (lambda: 50 / F.col("n_words"), 1.0, None),
    "repeated": (lambda: F.col("n_repeat_words") / F.col("n_words"), 0.3, None),
    "symbols": (lambda: F.col("n_symbols") / F.col("n_words"), 0.2, None),
    "lines": (lambda: F.col("n_dup_lines") / F.col("n_lines"), 0.3, None),
    "capitals": (lambda: F.col("n_capitals") / F.col("word_chars"), 0.4, None),
    "word_length": (lambda: F.abs(F.col("word_chars") / F.col("n_words") - 6), 5.0, None),
}


def matches(text: Column, pattern: str) -> Column:
    """How many parts of ``text`` match ``pattern``."""
    return (F.size(F.split(text, pattern, -1)) - 1).cast("long")


def text_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the counts that rules look at, per row; all are 0 for a null or empty text.

    n_repeat_words counts the words that lie in a three-word window found at least twice in the text.
    Each step is a column of its own, so that Spark evaluates it once.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("_id"), text.alias("text"))
    rows = rows.withColumn("words", split_words(F.col("text"), SPACE))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    counts = rows.select(
        "_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        matches(F.col("text"), r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        matches(F.col("text"), "[A-Z]").alias("n_capitals"),
        matches(F.col("text"), PLAIN_WORD).alias("n_plain"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # Each window is its hash with its position in the lowest bits, so that sorting brings repeats together.
    steps = {
        "bits": "length(bin(n_words))",
        "windows": "slice(transform(hashes, (h, i) -> shiftleft(shiftright("
        "xxhash64(h, get(hashes, i + 1), get(hashes, i + 2)), bits), bits) | i), 1, cast(greatest(n_words - 2, 0L) AS int))",
        "ordered": "sort_array(windows)",
        "repeats": "filter(ordered, (w, i) -> shiftright(w, bits) = shiftright(get(ordered, i - 1), bits)"
        " OR shiftright(w, bits) = shiftright(get(ordered, i + 1), bits))",
        "places": "sort_array(transform(repeats, w -> w & (shiftleft(1L, bits) - 1)))",
        "n_repeat_words": "aggregate(transform(places, (p, i) -> least(3L, coalesce(get(places, i + 1) - p, 3L))),"
        " 0L, (a, b) -> a + b)",
    }
    for name, step in steps.items():
        counts = counts.withColumn(name, F.expr(step))
    return counts.drop("hashes", *(s for s in steps if s != "n_repeat_words")).withColumnRenamed("_id", id_column)


def votes(counts: DataFrame) -> DataFrame:
    """``counts`` with a column vote_<rule> for each rule; rules abstain on documents without words."""

    def vote(value: Column, bad: float, good: float | None) -> Column:
        value = F.when(F.col("n_words") > 0, value)
        fine = F.lit(False) if good is None else value <= good
        return F.when(value > bad, BAD).when(fine, GOOD).otherwise(ABSTAIN)

    return counts.select("*", *(vote(v(), bad, good).alias(f"vote_{rule}") for rule, (v, bad, good) in RULES.items()))


def estimate(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[float]]:
    """The share of good documents, and for each rule how often its votes are right.

    ``patterns`` holds the combinations of votes that occur and how often. Rules are taken to be right
    more often than not, which tells good documents from bad ones without a label.
    """
    share, right = 0.8, [0.8] * len(RULES)
    total = sum(n for _, n in patterns)
    for _ in range(TURNS if total else 0):
        good = [1 / (1 + odds_against(share, right, pattern)) for pattern, _ in patterns]
        share = sum(g * n for g, (_, n) in zip(good, patterns)) / total
        share = min(0.99, max(0.5, share))
        for r in range(len(RULES)):
            cast = sum(n for p, n in patterns if p[r] != ABSTAIN)
            hit = sum(n * (g if p[r] == GOOD else 1 - g) for g, (p, n) in zip(good, patterns) if p[r] != ABSTAIN)
            right[r] = min(0.99, max(0.6, (hit + 4) / (cast + 5)))
    return share, right


def odds_against(share: float, right: list[float], pattern: tuple[int, ...]) -> float:
    """Odds that a document with these votes is bad."""
    factor = {BAD: lambda a: a / (1 - a), GOOD: lambda a: (1 - a) / a, ABSTAIN: lambda a: 1.0}
    return prod((factor[v](a) for v, a in zip(pattern, right)), start=(1 - share) / share)


def judged(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The counts and votes of every row and quality, the probability that its text is good.

    Extra columns of ``docs`` are ignored and repeated rows kept. An empty table gives an empty result.
    """
    rows = settled(votes(text_counts(docs, id_column, text_column)), "votes")
    names = [f"vote_{rule}" for rule in RULES]
    patterns = rows.groupBy(*names).count().collect()  # at most 3 to the number of rules
    share, right = estimate([(tuple(r[n] for n in names), r["count"]) for r in patterns])
    odds = F.lit((1 - share) / share)
    for name, a in zip(names, right):
        odds = odds * F.when(F.col(name) == BAD, a / (1 - a)).when(F.col(name) == GOOD, (1 - a) / a).otherwise(1.0)
    return rows.withColumn("quality", 1 / (1 + odds))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of a corpus folder; short and mostly repeated texts are never kept."""
    found = judged(corpus_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return found.select(
        "doc_id", *counts, failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality"
    )
