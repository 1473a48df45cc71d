"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function is applied to all shingles of a document; the smallest values are its sketch.
Inverted lists of retained values bring together documents whose sketches overlap. The union of two
sketches estimates their Jaccard similarity and sorts out chance meetings, which leaves small clusters.
Inside each cluster the full shingle sets decide which documents are linked.

Documents with equal shingle sets are one class throughout, so thousands of copies cost one row.
Lists and clusters too large for one task are compared block by block. Tasks return spanning links
of what they found, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault.llm.hashing import chunks, shingle_hashes, text_bytes, word_hashes
from seasonvault.llm.tables import broadcast_if_small, corpus_table, settled
from seasonvault.operators.components import connected_components

SHINGLE = 5
PERCENT = 80
# Retained values per document, and how many of them get inverted lists.
SKETCH = 64
LISTED = 32
# How far below the wanted similarity an estimate may lie: over four standard errors of a sketch.
SLACK = 0.2
# The most documents, and shingles, that one block of a list or cluster holds.
BLOCK_ROWS = 512
BLOCK_SHINGLES = 1_000_000

# Bytes as compared: A-Z lower-cased; the space and the characters from tab to carriage return part words.
CODES = np.arange(1, 257, dtype=np.uint16)
CODES[65:91] += 32
CODES[[9, 10, 11, 12, 13, 32]] = 0


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; empty without words."""
    data, starts = text_bytes(texts)
    for first, last in chunks(starts):
        own = starts[first : last + 1] - starts[first]
        words, before = word_hashes(data[starts[first] : starts[last]], own, CODES)
        for a, b in zip(before, before[1:]):
            found = np.sort(shingle_hashes(words[a:b], length))
            yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of ``sets`` share."""
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(at, minlength=len(values)) > 1
    column = (np.cumsum(shared) - 1)[at]
    kept = shared[at]
    row, column = row[kept], column[kept]
    common = np.diag([float(len(s)) for s in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    off = np.zeros_like(common)
    width = max(1, 4_000_000 // len(sets))  # columns at a time, so memory stays bounded
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), min(width, int(shared.sum()) - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        off += part @ part.T
    np.fill_diagonal(off, 0)
    return common + off


def spanning(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it is connected with."""
    label = np.arange(len(linked))
    np.fill_diagonal(linked, True)
    while True:
        lower = np.where(linked, label, len(label)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with the same value in the first column, across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1), len(key)]
        if held and held[-1].column(0)[0].as_py() != key[0]:
            yield pa.concat_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            if a and held:
                yield pa.concat_batches(held) if len(held) > 1 else held[0]
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.concat_batches(held)


def linked_in_blocks(
    rows: DataFrame, key: str, payload: str, link: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Spanning links (a, b) among rows (key, id, shingles, payload) with the same key.

    ``link`` turns the payloads of a group into its link matrix. The rows of a large group are dealt to
    blocks by their id, and each pair of blocks is one task.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = rows.groupBy(key).agg(blocks.alias("blocks"), F.count("*").alias("rows")).where("rows > 1")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = rows.join(sizes.drop("rows"), key).withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode_outer(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")).alias("task")
    dealt = dealt.select(task, "id", payload).repartition("task").sortWithinPartitions("task")
    kind = rows.schema["id"].dataType.simpleString()

    def span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = [], []
        for group in groups(batches):
            if group.num_rows > 1:
                label = spanning(link(group.column(2)))
                to = np.flatnonzero(label != np.arange(len(label)))
                if len(to):
                    first.append(group.column(1).take(pa.array(to)))
                    second.append(group.column(1).take(pa.array(label[to])))
        if first:
            links = pa.table([pa.concat_arrays(first), pa.concat_arrays(second)], ["a", "b"])
            yield from links.group_by(["a", "b"]).aggregate([]).to_batches()

    return dealt.mapInArrow(span, f"a {kind}, b {kind}").distinct()


def sketched(docs: DataFrame, shingle: int) -> DataFrame:
    """id, shingles (set size), digest of the whole set, sketch and the values to list, per document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches, listed = [], [], [], []
            for found in shingle_sets(batch.column(1), shingle):
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                sketches.append(found[:SKETCH].astype("<u8").tobytes())
                listed.append(found[:LISTED].view(np.int64))
            at = np.concatenate([[0], np.cumsum([len(x) for x in listed])]).astype(np.int32)
            values = np.concatenate(listed) if listed else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(sketches, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(at), pa.array(values)),
                ],
                ["id", "shingles", "digest", "sketch", "listed"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, shingles long, digest binary, sketch binary, listed array<long>"
    return docs.select("id", "text").mapInArrow(sketch, schema)


def near_duplicates(
    docs: DataFrame,
    percent: int = PERCENT,
    shingle: int = SHINGLE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: id, shingles, component (its smallest id) and kept (whether it is that id).

    Two documents are linked if their sets of ``shingle``-word shingles have a Jaccard similarity of at
    least ``percent`` in a hundred. Texts with fewer words are one shingle; null texts and texts without
    words have none and are linked with nothing. Ids may not be null or repeat. Links between sets are
    confirmed on the full sets; a link at the very threshold is overlooked with a probability below 1 in
    10,000, when the sketches are unusually far apart.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = settled(sketched(texts, shingle), "sketches")
    classes = sketches.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id"))
    classes = settled(classes, "classes")
    leaders = sketches.join(classes.select("id"), "id", "left_semi")

    # Two similar sketches share most listed values, so they also share one of the rarer half of each.
    values = leaders.select("id", F.explode("listed").alias("value"))
    counts = values.groupBy("value").agg(F.count("*").alias("documents"))
    rare = values.join(counts, "value").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("documents", "value"))).alias("all"))
    rare = rare.select("id", F.explode(F.slice("all", 1, F.ceil(F.size("all") / 2).cast("int"))).alias("v"))
    rare = rare.where("v.documents > 1").select("id", "v.value")
    lists = settled(rare.join(leaders.select("id", F.lit(0).alias("shingles"), "sketch"), "id"), "lists")

    lowest = percent / 100 - SLACK

    def overlap(sketches: pa.Array) -> np.ndarray:
        sets = [np.frombuffer(s.as_py(), "<u8") for s in sketches]
        common = common_counts(sets)
        # Up to the smaller of two largest values, both sketches are complete.
        top = np.array([s[-1] if len(s) == SKETCH else np.uint64(2**64 - 1) for s in sets])
        below = np.array([np.searchsorted(s, np.minimum(top, t), side="right") for s, t in zip(sets, top)])
        return common >= lowest * (below + below.T - common)

    clusters = connected_components(linked_in_blocks(lists, "value", "sketch", overlap))
    members = settled(clusters.join(sketches.select("id", "shingles"), "id"), "members")
    members = settled(texts.join(broadcast_if_small(members), "id"), "texts")

    def similar(found: pa.Array) -> np.ndarray:
        sets = list(shingle_sets(found, shingle))
        common = common_counts(sets)
        size = np.array([len(s) for s in sets])
        return 100 * common >= percent * (size[:, None] + size - common)

    links = connected_components(linked_in_blocks(members, "component", "text", similar))
    components = classes.join(links, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return sketches.join(components, "digest", "left").select(
        F.col("id").alias(id_column), "shingles", component.alias("component"), (component == F.col("id")).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of a corpus folder's documents, at a similarity of 85 in a hundred."""
    found = near_duplicates(corpus_table(spark, folder, "documents"), percent=85)
    return found.select("doc_id", F.col("shingles").alias("n_shingles"), F.col("component").alias("component_id"), "kept")
