"""Passages that repeat anywhere in a corpus, found by a logarithmic family of suffix arrays.

A byte is removed if a stretch of ``length`` bytes that covers it also starts anywhere else. Not every suffix
is indexed. Each stretch has one anchor, the place of its smallest hash of ``ANCHOR`` bytes, so equal stretches
have their anchors at the same place, and only the suffixes at anchors are kept, about one in 60.

A batch's suffix array holds these suffixes in the order of their first bytes' hash, which puts equal ones side by
side as the order of the alphabet would. New batches are merge-scanned against the levels of the family for
suffixes that begin alike, and levels of similar size are merged, so that n batches leave about log n levels.
Long matches are confirmed on hashes of whole stretches, and only where suffixes began alike: first for all
stretches with the same anchor together, then for a few neighbours, then one by one, each time where it is still open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault.llm.hashing import BASE, CHUNK, INVERSE, _powers, mixed
from seasonvault.llm.tables import broadcast_if_small, corpus_table, settled

LENGTH = 200
ANCHOR = 48
BATCHES = 4
# Neighbouring stretches compared together before single ones.
NEIGHBOURS = 16

BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
PLACE = np.uint64(CHUNK - 1)


def pieces(text: bytes, length: int, margin: int = 0) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Parts of a text: the range of stretches that start in it, and the place and bytes of all that they touch.

    With a ``margin``, that many more bytes come on both sides.
    """
    data, step = np.frombuffer(text, np.uint8), CHUNK // 2
    for start in range(0, len(data) - length + 1, step):
        place = max(0, start - margin)
        yield start, start + step, place, data[place : start + step + length - 1 + margin]


def stretch_hashes(data: np.ndarray) -> Callable[..., np.ndarray]:
    """A function from starts and ends of stretches of ``data`` to their hashes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * _powers(BASE, CHUNK)[: len(data)], out=sums[1:])
    inverse = _powers(INVERSE, CHUNK)[: len(sums)]
    return lambda starts, ends: mixed((sums[ends] - sums[starts]) * inverse[starts])


def anchored(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of stretches with the same anchor: hashes of its suffix and of the run, first start, starts, anchor."""
    hashed = stretch_hashes(data)
    size = min(ANCHOR, length)
    hashes = hashed(slice(0, len(data) - size + 1), slice(size, None))
    # The place in the low bits makes the first of equal hashes the smallest.
    least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
    wide, covered = length - size + 1, 1
    while covered < wide:
        step = min(covered, wide - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    anchors = (least & PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    last = np.append(first[1:], len(anchors))
    anchors = anchors[first]
    run = mixed(hashed(first, last + length - 1) + (anchors - first).astype(np.uint64))
    return hashes[anchors], run, first, last - first, anchors


def neighbours(runs: pa.StructArray, width: int) -> tuple[np.ndarray, ...]:
    """Runs (start, starts, anchor) cut every ``width`` starts, counted from the anchor.

    Gives where the cut begins, its first and number of starts that belong to the run, and the anchor.
    """
    first, starts, anchors = (c.to_numpy() for c in runs.flatten())
    low = (first - anchors) // width
    cuts = (first + starts - 1 - anchors) // width - low + 1
    run = np.repeat(np.arange(len(first)), cuts)
    begin = anchors[run] + width * (low[run] + np.arange(len(run)) - np.repeat(np.cumsum(cuts) - cuts, cuts))
    own = np.maximum(begin, first[run])
    return begin, own, np.minimum(begin + width, (first + starts)[run]) - own, anchors[run]


def indexed(docs: DataFrame, find: Callable[[bytes, pa.Scalar | None], Iterator[tuple[np.ndarray, ...]]]) -> DataFrame:
    """What ``find`` gives for the text, and for the runs if there are any, of documents (id, mark, text, runs)."""
    names = ["suffix", "run", "start", "starts", "anchor"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            runs = batch.column(3) if batch.num_columns > 3 else [None] * batch.num_rows
            for row, (text, own) in enumerate(zip(batch.column(2).cast(pa.binary()), runs)):
                for columns in find(text.as_py() or b"", own):
                    rows.append(np.full(len(columns[0]), row))
                    found.append([c.view(np.int64) for c in columns])
            if found:
                at = pa.array(np.concatenate(rows))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                columns = [batch.column(0).take(at), batch.column(1).take(at), *columns]
                yield pa.RecordBatch.from_arrays(columns, ["id", "mark", *names])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(index, f"id {kind}, mark long, " + ", ".join(f"{n} long" for n in names))


def suffixes(docs: DataFrame, length: int) -> DataFrame:
    """The indexed suffixes of documents (id, mark, text), each with the run of stretches that it stands for."""

    def sample(text: bytes, _: None) -> Iterator[tuple[np.ndarray, ...]]:
        for start, _, _, data in pieces(text, length):
            suffix, run, first, starts, anchors = anchored(data, length)
            yield suffix, run, first + start, starts, anchors + start

    return indexed(docs, sample)


def compared(docs: DataFrame, length: int, width: int) -> DataFrame:
    """The runs of documents (id, mark, text, runs), cut into ``width`` neighbouring stretches.

    ``suffix`` is now the hash of what all neighbours share, and ``run`` that of all that the run's own ones cover.
    """

    def compare(text: bytes, runs: pa.Scalar) -> Iterator[tuple[np.ndarray, ...]]:
        cuts = neighbours(runs.values, width)
        for low, high, place, data in pieces(text, length, width):
            begin, own, starts, anchors = (c[(cuts[1] >= low) & (cuts[1] < high)] for c in cuts)
            if len(begin):
                # The way to the anchor is part of both hashes, so that neighbours only meet in the same order.
                hashed, a, b = stretch_hashes(data), begin - place, own - place
                shared = hashed(a + width - 1, a + length) + (anchors - begin).view(np.uint64)
                whole = hashed(b, b + starts - 1 + length) + (anchors - own).view(np.uint64)
                yield mixed(shared), mixed(whole), own, starts, anchors

    return indexed(docs, compare)


@dataclass
class SuffixFamily:
    """Levels of suffix arrays, largest first, and the suffixes that were found to begin alike.

    ``add`` takes the suffixes of a new batch. Each level is a stored table of distinct suffixes.
    """

    levels: list[tuple[int, DataFrame]] = field(default_factory=list)
    alike: list[DataFrame] = field(default_factory=list)

    def add(self, batch: DataFrame) -> None:
        # Levels merge only when the next batch comes, so the last ones never merge in vain.
        while len(self.levels) > 1 and self.levels[-2][0] < 2 * self.levels[-1][0]:
            merged = self.levels.pop()[1].union(self.levels.pop()[1]).distinct().sortWithinPartitions("suffix")
            merged = settled(merged, "level")
            self.levels.append((merged.count(), merged))
        fresh = batch.groupBy("suffix").agg((F.count("*") > 1).alias("met"))
        for _, level in self.levels:
            fresh = fresh.join(level.withColumn("_there", F.lit(True)), "suffix", "left")
            fresh = fresh.select("suffix", (F.col("met") | F.col("_there").isNotNull()).alias("met"))
        fresh = settled(fresh.sortWithinPartitions("suffix"), "level")
        self.alike.append(fresh.where("met").select("suffix"))
        self.levels.append((fresh.count(), fresh.select("suffix")))

    def repeated(self) -> DataFrame:
        """The suffixes that begin at two places or more, once each."""
        return reduce(DataFrame.union, self.alike).distinct()


def same_row(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on id and mark, where a null id equals another."""
    right = right.withColumnsRenamed({"id": "_id", "mark": "_mark"})
    joined = left.join(right, (left["mark"] == right["_mark"]) & left["id"].eqNullSafe(right["_id"]), how)
    return joined.drop("_id", "_mark")


def told_apart(found: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of the runs that repeat as a whole, and the runs that may repeat in part.

    Of equal runs, only one is compared further.
    """
    place = F.struct("id", "mark", "start", "starts", "anchor")
    runs = settled(found.groupBy("suffix", "run").agg(F.count("*").alias("copies"), F.min(place).alias("one")), "runs")
    repeated = broadcast_if_small(runs.where("copies > 1").select("suffix", "run"))
    whole = found.join(repeated, ["suffix", "run"], "left_semi")
    whole = whole.select("id", "mark", "start", (F.col("start") + F.col("starts") + length - 1).alias("end"))
    differ = runs.groupBy("suffix").agg(F.count("*").alias("runs")).where("runs > 1")
    return whole, runs.join(differ, "suffix", "left_semi").select("one.*")


def with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The documents (id, mark, text) that hold any of ``runs``, with a list of theirs."""
    runs = runs.groupBy("id", "mark").agg(F.collect_list(F.struct("start", "starts", "anchor")).alias("runs"))
    runs = settled(runs, "open")
    # Their ids are few enough to be sent around more often than the lists, and then only these texts move.
    texts = same_row(texts, broadcast_if_small(runs.select("id", "mark")), "left_semi")
    return same_row(texts, runs, "inner")


def repeated_spans(texts: DataFrame, length: int, batches: int) -> DataFrame:
    """Where documents (id, mark, text) hold bytes of repeated stretches: id, mark, start and end, with overlaps."""
    found = settled(suffixes(texts, length).withColumn("batch", F.pmod("mark", F.lit(batches))), "suffixes")
    family = SuffixFamily()
    for batch in range(batches):
        family.add(found.where(F.col("batch") == batch))
    repeated = broadcast_if_small(settled(family.repeated(), "repeated"))
    spans, runs = told_apart(settled(found.join(repeated, "suffix", "left_semi").drop("batch"), "alike"), length)
    for width in (min(NEIGHBOURS, length), 1):
        more, runs = told_apart(settled(compared(with_runs(texts, runs), length, width), "compared"), length)
        spans = spans.union(more)
    return spans


def joined_spans(spans: DataFrame) -> DataFrame:
    """The spans of each document (id, mark) without overlaps, in one list."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for own in batch.column(2):
                start, end = (c.to_numpy() for c in own.values.flatten())
                order = np.argsort(start)
                start, end = start[order], np.maximum.accumulate(end[order])
                first = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
                last = np.append(first[1:], len(start)) - 1
                lists.append([{"start": a, "end": b} for a, b in zip(start[first].tolist(), end[last].tolist())])
            lists = pa.array(lists, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["id", "mark", "spans"])

    kind = spans.schema["id"].dataType.simpleString()
    spans = spans.groupBy("id", "mark").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return spans.mapInArrow(join, f"id {kind}, mark long, spans array<struct<start: long, end: long>>")


def cut(docs: DataFrame) -> DataFrame:
    """Documents (id, text, spans) without the bytes in ``spans``: id, bytes, removed, spans and kept."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
                text, spans = text.as_py() or b"", spans or []
                ends = [0, *(s["end"] for s in spans)]
                kept = b"".join(text[a:b] for a, b in zip(ends, [*(s["start"] for s in spans), len(text)]))
                rows.append((len(text), len(text) - len(kept), len(spans), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "bytes", "removed", "spans", "kept"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(keep, f"id {kind}, bytes long, removed long, spans long, kept binary")


def without_repeated_passages(
    docs: DataFrame, length: int = LENGTH, batches: int = BATCHES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: id, bytes (of its text in UTF-8), removed (how many of them), spans and kept.

    Removed is every byte covered by a stretch of ``length`` bytes that also starts elsewhere in ``docs``, in the
    same text or another; all copies go, the first too. ``spans`` counts the removed runs, and ``kept`` holds the
    other bytes, which may break a character in two. Texts that are null, empty or shorter than ``length`` stay
    as they are (null as empty). Rows that repeat an id, or a whole row, count as texts of their own. Null ids are
    allowed, other columns are ignored, and an empty table gives an empty result.
    """
    text = F.col(text_column).cast("string")
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    spans = settled(joined_spans(repeated_spans(texts, length, batches)), "spans")
    found = cut(same_row(texts, spans, "left").select("id", "text", "spans"))
    return found.withColumnRenamed("id", id_column)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of a corpus folder's documents without passages of 200 bytes or more that repeat."""
    found = without_repeated_passages(corpus_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        F.col("bytes").alias("n_bytes"),
        F.col("removed").alias("n_removed"),
        F.col("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
