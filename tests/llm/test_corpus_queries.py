"""The queries over a whole corpus folder against plain Python versions of what they return."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from seasonvault.llm.decontamination import contamination_report
from seasonvault.llm.languages import identified, language_model
from seasonvault.llm.packing import document_packing, tokenized_pieces
from seasonvault.llm.quality import document_quality
from seasonvault.llm.secrets import document_secrets
from seasonvault.llm.sharding import document_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRETS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def table(folder, name, *columns):
    rows = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns)).to_pylist()
    return [tuple(r[c] for c in columns) for r in rows]


def found(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_counts(spark, folder):
    want = []
    for doc_id, text in table(folder, "documents", "doc_id", "text"):
        text = text or ""
        words, seen, repeats = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            repeats += bool(WORD.search(line)) and line in seen
            seen.add(line)
        windows = defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want.append((doc_id, len(words), sum(map(len, words)), symbols, repeats, len(repeated), failed))
    df = document_quality(spark, folder)
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert found(df, *columns) == sorted(want)
    assert df.where("base_failed AND kept").count() == 0


def test_secrets(spark, folder):
    want = []
    for doc_id, text in table(folder, "documents", "doc_id", "text"):
        spans = []
        for order, (kind, pattern) in enumerate(SECRETS.items()):
            for m in pattern.finditer(text or ""):
                size = len(m[2]) if kind == "assign" else len(m[0])
                if size >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                    spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
        counts = Counter(order for _, order, _ in spans)
        want.append((doc_id, counts[0], counts[1], counts[2], sha(",".join(s for *_, s in sorted(spans)))))
    df = document_secrets(spark, folder)
    assert found(df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == sorted(want)


def test_benchmark_passages(spark, folder):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = defaultdict(set)
    for item, text in table(folder, "benchmark", "item_id", "text"):
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            items[tuple(own[i : i + 10])].add(str(item))
    sizes = {len(w) for w in items}
    want = []
    for doc_id, text in table(folder, "documents", "doc_id", "text"):
        own, hit, met = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in items:
                    hit |= set(range(i, i + size))
                    met |= items[tuple(own[i : i + size])]
        want.append((doc_id, len(own), len(hit), len(met), sha(",".join(sorted(met))), bool(hit)))
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found(contamination_report(spark, folder), *columns) == sorted(want)


def test_packing(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = document_packing(spark, folder).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    total = 0
    for doc_id, text in table(folder, "documents", "doc_id", "text"):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[doc_id])
        assert [p for p, *_ in own] == list(range(len(own))) and (len(own) == 1 or all(p[2] == 2048 for p in own[1:]))
        at = 0
        for _, start, length, crc in own:
            assert start == at and crc == zlib.crc32(ids[at : at + length].tobytes())
            at += length
        assert at == len(ids)
        total += at
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= -(-total // 2048) + 1


def test_added_tokens_in_texts(spark):
    """Made-up texts that spell the end-of-text token."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x<|endoftext|", " <|endoftext|>\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in tokenized_pieces(docs, open(path).read()).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_shards_hold_every_document_once(spark, folder):
    rows = document_shards(spark, folder).collect()
    want = [(i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in table(folder, "documents", "doc_id", "text")]
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows) == sorted(want)
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values()) and set(shards) <= set(range(40))


def test_numbers_are_no_letters(spark):
    learnt = spark.createDataFrame([("en", "the cat and the dog " * 20), ("de", "der Hund und die Katze " * 20)], "lang string, text string")
    texts = ["½ ² ①", "12 :-)", "½a", "x", "漢", None]
    found = identified(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), *language_model(learnt)).collect()
    assert [r.lang_pred == "und" for r in sorted(found)] == [True, True, False, False, False, True]
    assert next(r.score for r in found if r.doc_id == 3) == 0.5
