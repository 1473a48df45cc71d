"""Finding benchmark passages in training documents, by word windows.

Every benchmark item is cut into windows of consecutive normalised words. Documents are scanned
window by window against the set of window hashes, the few hits are verified against the words
themselves, and the hit words or the documents that hold them can then be removed. All steps are
Spark's own functions.

The hash set is sent to every executor only if its measured size allows; a larger benchmark is
joined by a shuffle, in which adaptive execution splits windows that very many documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault.llm.tables import broadcast_if_small, corpus_table, settled
from seasonvault.llm.words import ascii_lower, split_words

WINDOW = 10
# Everything but digits, lower-case letters and non-ASCII characters parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Windows that may be broadcast: hash and words take about 100 bytes each, so 20 MB at most.
MOST_BROADCAST = 200_000


def normalised_words(text: Column) -> Column:
    """Words of a text for comparison: A-Z lower-cased, punctuation and spaces dropped."""
    return split_words(ascii_lower(text), BETWEEN_WORDS)


def windows_of(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """(id, length, at, hash) of every ``length`` consecutive words of ``rows`` (id, words).

    ``at`` counts from 1. Hashes of long windows are made from those of two shorter ones, so a window
    costs a few steps instead of one per word. Each step is a column of its own: written as one
    expression, Spark would evaluate the inner steps again for each mention.
    """

    def joined(first: str, second: str, apart: int) -> Column:
        both = F.greatest(F.size(second) - apart, F.lit(0))
        return F.zip_with(F.slice(first, 1, both), F.slice(second, apart + 1, both), lambda a, b: F.xxhash64(a, b))

    hashed = rows.select("id", F.transform("words", lambda w: F.xxhash64(w)).alias("_1"))
    size = 1
    while 2 * size <= max(lengths):
        hashed = hashed.withColumn(f"_{2 * size}", joined(f"_{size}", f"_{size}", size))
        size *= 2
    for length in lengths:
        parts = [1 << i for i in range(length.bit_length()) if length >> i & 1][::-1]
        covered = parts[0]
        for part in parts[1:]:
            hashed = hashed.withColumn(f"_{covered + part}", joined(f"_{covered}", f"_{part}", covered))
            covered += part
    every = F.array(*(F.struct(F.lit(n).alias("length"), F.col(f"_{n}").alias("hashes")) for n in lengths))
    # The outer form of explode, since Spark evaluates the inner form's array twice, once as a filter.
    arrays = hashed.select("id", F.explode_outer(every).alias("w")).select("id", "w.length", "w.hashes")
    return arrays.select("id", "length", F.posexplode_outer("hashes").alias("at", "hash")).select(
        "id", "length", (F.col("at") + 1).alias("at"), "hash"
    )


def benchmark_windows(benchmark: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """item, length, hash and words of each window; an item with fewer words is one window."""
    items = benchmark.select(
        F.struct(F.col(id_column).cast("string").alias("item"), F.monotonically_increasing_id()).alias("id"),
        normalised_words(F.col(text_column)).alias("words"),
    )
    items = settled(items.where(F.size("words") > 0), "items")
    length = F.least(F.size("words"), F.lit(window))
    lengths = [r[0] for r in items.select(length).distinct().collect()]  # at most ``window`` rows
    windows = windows_of(items, lengths or [window]).join(items, "id").where(F.col("length") == length)
    text = F.array_join(F.slice("words", F.col("at"), F.col("length")), " ")
    return windows.where("hash IS NOT NULL").select("id.item", "length", "hash", text.alias("passage")).distinct()


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row per document: id, words, hit (positions of hit words, from 1) and items.

    A word is hit if it lies inside an occurrence of any benchmark window; items are the ids, sorted
    as strings, of the benchmark items with an occurring window. Null and empty texts have no words
    and hit nothing, on either side. Items without an id hit words but are not listed. Repeated
    items count once; every document row is kept, and rows with the same id share their hits.
    """
    passages = settled(benchmark_windows(benchmark, window, item_column, item_text_column), "passages")
    lengths = [r["length"] for r in passages.select("length").distinct().collect()]  # at most ``window`` rows
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))

    scanned = texts.select(F.col("_id").alias("id"), normalised_words(F.col("_text")).alias("words"))
    scanned = windows_of(scanned, lengths or [window]).withColumnRenamed("id", "_id")
    wanted = broadcast_if_small(passages.select("hash", "length", "passage").distinct(), MOST_BROADCAST)
    hits = scanned.join(wanted, ["hash", "length"])
    hits = hits.groupBy("_id").agg(F.collect_set(F.struct("at", "length", "passage")).alias("_hits"))

    real = F.filter(
        F.coalesce("_hits", F.array()),
        lambda h: F.array_join(F.slice("_words", h["at"], h["length"]), " ") == h["passage"],
    )
    inside = F.flatten(F.transform("_real", lambda h: F.sequence(h["at"], h["at"] + h["length"] - 1)))
    judged = (
        texts.join(hits, "_id", "left")
        .select("_id", normalised_words(F.col("_text")).alias("_words"), "_hits")
        .select("_id", F.coalesce(F.size("_words"), F.lit(0)).alias("words"), real.alias("_real"))
        .select(
            "_id",
            F.greatest("words", F.lit(0)).alias("words"),
            F.array_sort(F.array_distinct(inside)).alias("hit"),
            F.array_distinct(F.col("_real.passage")).alias("_passages"),
        )
    )
    judged = settled(judged, "scanned")
    items = (
        judged.select("_id", F.explode("_passages").alias("passage"))
        .join(passages.select("passage", "item").where("item IS NOT NULL").distinct(), "passage")
        .groupBy("_id")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    return judged.join(items, "_id", "left").select(
        F.col("_id").alias(id_column), "words", "hit", F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a corpus folder, how much of it the folder's benchmark items cover."""
    found = contaminated_documents(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        F.col("words").cast("long").alias("n_words"),
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )
