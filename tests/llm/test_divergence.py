"""Divergence of sources against plain counting."""

import random
import re
from collections import Counter, defaultdict

from seasonvault.llm.divergence import document_divergence, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, least_documents, top_terms):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = Counter(t.translate(LOWER) for t in TERM.findall(text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(terms.keys())
    out = []
    for lang, found in documents.items():
        kept = sorted(t for t, n in found.items() if n >= least_documents)
        sources = {s: c for (own, s), c in counts.items() if own == lang}
        every = sum(sources.values(), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        of = {s: shares(c) for s, c in sources.items()}
        whole = shares(every)
        for s, p in of.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), o) for o, q in of.items() if o != s]
            terms = [(p[t] - whole[t], t) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top_terms)):
                items = sorted(items, key=lambda i: (-i[0], i[1].encode()))[:most]
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


def compare(spark, rows, least_documents, top_terms):
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS term", "2 AS count", "'s' AS share")
    found = source_divergence(docs, least_documents, top_terms)
    assert sorted(map(tuple, found.collect())) == plain(rows, least_documents, top_terms)


def test_same_as_plain_counting(spark):
    draw = random.Random(3)
    words = ["Über", "über", "ÜBER", "the", "The", "don't", "x1y", "漢字", "a_b", "[no]", "zebra", "é", "tab\tbed", " "]
    rows = []
    for i in range(200):
        lang, source = draw.choice(["de", "en", None]), draw.choice(["a", "b", "é", None, ""])
        own = draw.sample(words, 7)
        rows.append((lang, source, " ".join(draw.choices(own, k=draw.randint(0, 25)))))
    rows += [("fr", "only", "un deux"), ("it", "x", None), ("it", "y", ""), ("en", "silent", "123 !?"), *rows[:9]]
    compare(spark, rows, 12, 4)
    compare(spark, rows, 1, 50)
    compare(spark, rows, 500, 50)


def test_very_long_text_and_empty_table(spark):
    compare(spark, [("en", "a", "word " * 200_000 + "x" * 300_000), ("en", "b", "word other")], 1, 3)
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_documents_of_a_corpus_folder(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "source", "text").collect()]
    found = document_divergence(spark, folder)
    assert [t for _, t in found.dtypes] == ["string", "string", "string", "string", "bigint", "int"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 30, 50)
