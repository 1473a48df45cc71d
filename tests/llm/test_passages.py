"""Repeated passages against a plain search for every stretch."""

import hashlib
import random
from collections import Counter

import pytest

from seasonvault.llm.passages import SuffixFamily, document_passages, without_repeated_passages


def plain(texts, length):
    """For each text: bytes, removed bytes, removed runs and the bytes kept."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), len(gone.replace(b"\0", b" ").split()), kept))
    return out


def compare(spark, rows, length, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long, suffix string")
    found = [tuple(r) for r in without_repeated_passages(docs, length, **options).collect()]
    want = [(r[0], *p) for r, p in zip(rows, plain([r[1] for r in rows], length))]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(((a, b, c, d, bytes(e)) for a, b, c, d, e in found), key=order) == sorted(want, key=order)


def some_texts():
    """Made-up texts that share passages of many lengths, also across characters of several bytes."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdeéü漢", k=draw.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(n) for n in (8, 15, 30, 60, 200)]
    texts = [text(draw.randint(0, 60)) + draw.choice(shared) + text(draw.randint(0, 60)) for _ in range(60)]
    cut = [t[draw.randint(0, 40) : len(t) - draw.randint(0, 40)] for t in texts[:20]]
    return texts + cut + texts[:3] + [None, "", "a", "ab" * 400, "x" * 700, "x" * 90, shared[4] * 2]


@pytest.mark.parametrize("length", [20, 64, 200])
def test_same_bytes_go_as_in_a_plain_search(spark, length):
    compare(spark, [(i, t, 1, "x") for i, t in enumerate(some_texts())], length)


def test_repeated_and_null_ids_are_texts_of_their_own(spark):
    texts = some_texts()
    rows = [(i % 5 if i % 7 else None, t, None, None) for i, t in enumerate(texts)]
    compare(spark, rows + rows[:2], 50, batches=3)


def test_very_long_texts_are_searched_in_parts(spark):
    draw = random.Random(5)
    long = "".join(draw.choices("abcdefgh ", k=1_100_000))
    rows = [(1, long), (2, "start " + long[1_048_000:1_049_000]), (3, long[-250:] + "end"), (4, long[:199])]
    found = {r.doc_id: r for r in without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].removed for i in (1, 2, 3, 4)] == [1250, 1000, 250, 0]
    assert bytes(found[1].kept).decode() == long[:1_048_000] + long[1_049_000:-250]
    assert bytes(found[2].kept) == b"start "


def test_number_of_batches_does_not_matter(spark):
    rows = [(i, t, 1, "x") for i, t in enumerate(some_texts())]
    compare(spark, rows, 30, batches=1)
    compare(spark, rows, 30, batches=7)


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_family_keeps_few_levels_and_finds_what_meets(spark):
    family = SuffixFamily()
    for batch in range(8):
        family.add(spark.createDataFrame([(n,) for n in range(batch * 10, batch * 10 + 11)], "suffix long"))
    assert len(family.levels) <= 4
    assert sum(size for size, _ in family.levels) >= 81
    assert sorted(r.suffix for r in family.repeated().collect()) == list(range(10, 80, 10))


def test_documents_of_a_corpus_folder(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = {r.doc_id: (*p[:3], hashlib.sha256(p[3]).hexdigest()) for r, p in zip(rows, plain([r.text for r in rows], 200))}
    assert {r[0]: tuple(r[1:]) for r in document_passages(spark, folder).collect()} == want
