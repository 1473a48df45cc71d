"""Packing token sequences: documents are tokenized, cut and packed into full sequences.

Bins are chosen by minimum bin slack: for each bin, subset-sum dynamic programming over the
lengths still available finds the fullest feasible combination, which is then removed. All
pieces of one length are alike to the packer, so it works on the number of pieces per length
(at most ``capacity`` numbers, whatever the corpus size) and repeats a combination for as long
as its lengths last. Spark then deals the pieces of each length to the places found.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault.llm.tables import corpus_table, numbered, settled

CAPACITY = 2048
END_OF_TEXT = 0
VOCABULARY = "byte_bpe_50k.json"

# How the tokenizer's byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_ranks(vocabulary: str) -> dict[bytes, int]:
    """Token bytes to ids of a byte-level BPE vocabulary in ``tokenizers`` JSON.

    Such a file spells each byte as one printable character: printable Latin-1 characters
    stand for themselves, all other bytes for characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in plain}
    spelled |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    model = json.loads(vocabulary)
    special = {t["content"] for t in model.get("added_tokens") or []}
    return {
        bytes(spelled[c] for c in token): i
        for token, i in model["model"]["vocab"].items()
        if token not in special
    }


@lru_cache(maxsize=2)
def _encoding(vocabulary: str):
    import tiktoken

    added = {t["content"]: t["id"] for t in json.loads(vocabulary).get("added_tokens") or []}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merge_ranks(vocabulary), special_tokens=added)


def piece_starts(n: int, capacity: int) -> list[int]:
    """Where the pieces of a sequence of ``n`` tokens begin: full ones, behind a shorter first."""
    if n <= capacity:
        return [0]
    return [0, *range(n % capacity or capacity, n, capacity)]


def tokenized_pieces(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = CAPACITY,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Token ids of each document plus the end-of-text id, cut into pieces of ``capacity`` ids.

    ``vocabulary`` is the content of a byte-level BPE file in ``tokenizers`` JSON; where a text spells one of
    its added tokens, that token's id stands for it. Only documents longer than ``capacity`` are cut. Returns
    the id column, piece, start, length, ids_crc32 and, if asked for, ids (little-endian unsigned
    32-bit). A null or empty text gives one piece that holds the end-of-text id alone. Other
    columns of ``docs`` are ignored.
    """
    ids = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"))
    key = ids.schema[0]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one file of about 2 MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            rows: dict[str, list] = defaultdict(list)
            for i, text in enumerate(batch.column(1)):
                found = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                tokens = np.append(found, END_OF_TEXT).astype("<u4")
                starts = piece_starts(len(tokens), capacity)
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(tokens)])):
                    raw = tokens[a:b].tobytes()
                    rows["row"].append(i)
                    rows["piece"].append(k)
                    rows["start"].append(a)
                    rows["length"].append(b - a)
                    rows["ids_crc32"].append(zlib.crc32(raw))
                    if with_ids:
                        rows["ids"].append(raw)
            if not rows:
                continue
            columns = [
                batch.column(0).take(pa.array(rows["row"], pa.int32())),
                pa.array(rows["piece"], pa.int32()),
                *(pa.array(rows[c], pa.int64()) for c in ("start", "length", "ids_crc32")),
            ]
            names = [key.name, "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(rows["ids"], pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"`{key.name}` {key.dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return ids.mapInArrow(encode, schema + (", ids binary" if with_ids else ""))


def fullest(counts: dict[int, int], lengths: list[int], room: int) -> list[int]:
    """The available lengths whose sum comes closest to ``room`` without passing it.

    Bit s of a bitset says that sum s can be reached. Lengths are added from the longest on, and
    the search stops as soon as the room can be filled, so short pieces stay for later bins.
    """
    reached, steps = 1, []
    full = (1 << (room + 1)) - 1
    for length in lengths:
        if length > room:
            continue
        copies, size = min(counts[length], room // length), 1
        while copies > 0:
            size = min(size, copies)
            steps.append((reached, length, size))
            reached |= (reached << (length * size)) & full
            copies -= size
            size *= 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, []
    for before, length, size in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * size
            total -= length * size
    return chosen


def minimum_bin_slack(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many bins each fills, using up all ``counts``.

    Each bin takes the longest piece left and the fullest combination beside it.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    lengths = sorted(left, reverse=True)
    bins = []
    while lengths:
        longest = lengths[0]
        left[longest] -= 1
        bin_ = [longest, *fullest(left, lengths, capacity - longest)]
        left[longest] += 1
        used = {n: bin_.count(n) for n in set(bin_)}
        times = min(left[n] // k for n, k in used.items())
        for n, k in used.items():
            left[n] -= k * times
        lengths = [n for n in lengths if left[n]]
        bins.append((bin_, times))
    return bins


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, packing them into as few sequences as found.

    ``pieces`` has a column length from 1 to ``capacity``; ``order`` names columns that together tell
    its rows apart. It is read more than once, so pass a stored table. Pieces of a sequence follow
    each other without gaps from offset 0. An empty table gives an empty result.
    """
    sizes = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # <= capacity rows
    places: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    used: dict[int, int] = defaultdict(int)
    sequence = 0
    for lengths, times in minimum_bin_slack(sizes, capacity):
        offset = 0
        for n in lengths:
            places[n].append((used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    # By length: the first rank of each run of places, the run's first sequence and its offset.
    runs = {n: np.array(found, dtype=np.int64).T for n, found in places.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            to = np.zeros((2, len(length)), dtype=np.int64)
            for n in np.unique(length):
                rows = np.flatnonzero(length == n)
                first, sequences, offsets = runs[int(n)]
                run = np.searchsorted(first, rank[rows], side="right") - 1
                to[:, rows] = sequences[run] + rank[rows] - first[run], offsets[run]
            kept = [c for c in batch.schema.names if c != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(to[0]), pa.array(to[1])], [*kept, "sequence_id", "offset"]
            )

    ranked = numbered(pieces, ["length"], order, "_rank", sum(sizes.values())).select(*pieces.columns, "_rank")
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(place, schema)


def packed_documents(docs: DataFrame, vocabulary_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``vocabulary_file`` defaults to the 50k byte-level vocabulary in the folder TOKENIZER_DIR names. Only
    the driver reads it. Document ids may not repeat.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    return pack(settled(tokenized_pieces(docs, vocabulary, capacity, with_ids=False), "pieces"), capacity)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a corpus folder, packed into sequences of 2048 tokens."""
    return packed_documents(corpus_table(spark, folder, "documents"))
