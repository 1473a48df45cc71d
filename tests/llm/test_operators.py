"""Corpus operators on small rows built here, odd rows included, against plain Python versions.

All texts, credentials and insults below are made up for these tests.
"""

import os
import random
import re

import pyarrow as pa
import pytest

from corpus_pipeline import in_a_known_language
from seasonvault.llm.decontamination import contaminated_documents
from seasonvault.llm.extraction import main_text
from seasonvault.llm.languages import identified, language_model
from seasonvault.llm.near_duplicates import near_duplicates
from seasonvault.llm.packing import minimum_bin_slack, packed_documents
from seasonvault.llm.quality import judged
from seasonvault.llm.secrets import scan
from seasonvault.llm.sharding import sharded
from seasonvault.llm.toxicity import trained

SCHEMA = "doc_id long, text string, length long"
WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "ran tel sim pod vuk".split()]


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    rows = [(1, base), (2, base), (3, base + " end"), (4, prose(2, 200)), (5, None), (6, ""), (7, " \n\t"), (8, "one two"), (9, "One two")]
    return spark.createDataFrame([(i, t, 7) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(spark):
    pick, texts = random.Random(3), []
    for group in range(12):
        words = prose(group, 80).split()
        for _ in range(5):
            copy = list(words)
            for _ in range(pick.randrange(5)):
                copy[pick.randrange(80)] = "new" + str(pick.random())
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(76)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component"] for r in found} == dict(enumerate(group))


def test_near_duplicates_of_odd_rows(docs, empty):
    found = {r["doc_id"]: (r["shingles"] > 0, r["component"]) for r in near_duplicates(docs).collect()}
    assert [found[i][1] for i in range(1, 10)] == [1, 1, 1, 4, 5, 6, 7, 8, 8]
    assert not any(found[i][0] for i in (5, 6, 7))
    assert near_duplicates(empty).count() == 0


def test_packing_fills_sequences_without_gaps(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packed_documents(docs, path, capacity=64).collect()
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    ends = {}
    for sequence, offset, length in places:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 64
    assert [r["length"] for r in rows if r["doc_id"] in (5, 6)] == [1, 1]
    assert packed_documents(empty, path).count() == 0


def test_bins_use_every_piece_once():
    counts = {60: 3, 50: 4, 40: 4, 14: 9, 1: 5}
    used = dict.fromkeys(counts, 0)
    for lengths, times in minimum_bin_slack(counts, 64):
        assert sum(lengths) <= 64
        for n in lengths:
            used[n] += times
    assert used == counts


def test_benchmark_passages_are_found_and_nothing_else(spark, docs, empty):
    item = prose(9, 15)
    texts = [(1, "Intro. " + item.upper() + ", more words"), (2, " ".join(item.split()[:9])), (3, None), (4, "short item!")]
    benchmark = spark.createDataFrame([(10, item), (9, item), (8, "Short  item"), (7, None), (None, item)], "item_id long, text string")
    found = {r["doc_id"]: r for r in contaminated_documents(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()}
    assert (found[1]["hit"], found[1]["items"]) == (list(range(2, 17)), ["10", "9"])
    assert (found[2]["hit"], found[3]["words"], found[4]["items"]) == ([], 0, ["8"])
    assert all(not r["hit"] for r in contaminated_documents(docs, benchmark.limit(0)).collect())
    assert contaminated_documents(empty, benchmark).count() == 0


def test_quality_counts_and_verdicts(spark, docs, empty):
    good = [(i, prose(i, 120) + ".") for i in range(40)]
    bad = [(100 + i, " ".join(w + "###" for w in prose(i, 120).split())) for i in range(8)]
    found = {r["doc_id"]: r for r in judged(spark.createDataFrame(good + bad, "doc_id long, text string")).collect()}
    assert all((found[i]["quality"] >= 0.5) == (i < 100) for i in found)
    counts = {r["doc_id"]: r for r in judged(docs).collect()}
    assert counts[5]["n_words"] == counts[7]["n_words"] == 0 and counts[8]["word_chars"] == 6
    assert judged(empty).count() == 0


@pytest.mark.parametrize("letters", ["ابتدسلمن", "אבגדהלמנ", "가나다라마바사", "कखगतदनिाी", "的一是不了人我在"])
def test_clean_texts_in_scripts_without_case_are_kept(spark, letters):
    pick = random.Random(letters)
    word = lambda: letters[0] + "".join(pick.choice(letters) for _ in range(4))
    good = [(i, " ".join(word() for _ in range(120)) + ".") for i in range(5)] + [(i, prose(i, 120)) for i in range(5, 30)]
    bad = [(100 + i, " ".join(w + "###" for w in prose(i, 120).split())) for i in range(30)]
    found = judged(spark.createDataFrame(good + bad, "doc_id long, text string")).collect()
    assert all((r["quality"] >= 0.5) == (r["doc_id"] < 100) for r in found)


def test_versions_with_one_id_have_their_own_secrets(spark):
    rows = [(1, "clean"), (1, "password = 'abcdef12'"), (1, "new: password = 'abcdef12'"), (2, "clean")]
    found, ledger = scan(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"], *(s["start"] for s in r["spans"])) for r in found.collect()) == [(1,), (1, 0), (1, 5), (2,)]
    assert ledger.count() == 3


def test_secrets_are_scanned_once_per_content(spark, docs, empty):
    rows = [(1, "é password = 'abcdef12'"), (2, "é password = 'abcdef12'"), (3, "token: abc"), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found, ledger = scan(table)
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found.collect()}
    assert spans == {1: [("assign", 2, 22)], 2: [("assign", 2, 22)], 3: [], 4: []}
    assert ledger.count() == 3
    again, new = scan(table, ledger)
    assert new.count() == 0 and {r["doc_id"]: len(r["spans"]) for r in again.collect()} == {1: 1, 2: 1, 3: 0, 4: 0}
    assert scan(empty)[0].count() == 0


def test_shards_are_near_equal_and_numbered(spark, empty):
    from pyspark.sql import functions as F

    table = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(4000)], "doc_id long, text string")
    rows = sharded(table, {"same": F.lit(1), "length": F.length("text")}, shards=7).collect()
    sizes, slots = {}, {}
    for r in rows:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(sizes) == 7 and max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharded(empty, {"length": F.length("text")}).count() == 0


def test_languages_and_mixtures(spark, docs, empty):
    english, german = "the cat and the dog were with them ", "der Hund und die Katze waren nicht dort "
    table = spark.createDataFrame([("en", english * 20), ("de", german * 20), (None, "zz")], "lang string, text string")
    names, chances = language_model(table)
    rows = [(1, english * 3), (2, german * 9 + english * 9), (3, "123 !"), (4, None)]
    found = {r["doc_id"]: r for r in identified(spark.createDataFrame(rows, "doc_id long, text string"), names, chances).collect()}
    assert found[1]["lang_pred"] == "en" and set(found[2]["languages"]) == {"de", "en"}
    assert found[3]["lang_pred"] == found[4]["lang_pred"] == "und"
    assert identified(empty, names, chances).count() == 0


def test_only_texts_in_no_learnt_language_are_dropped(spark):
    parts = {
        "en": "the cat and the dog were with them ", "de": "der Hund und die Katze waren nicht dort ",
        "fr": "le chien et le chat sont avec nous ici ",
    }
    rows = [(i, lang, text * 20) for i, (lang, text) in enumerate(parts.items())]
    rows += [(3, None, "".join(text * 9 for text in parts.values())), (4, None, "кошка и собака были вместе с ними " * 9), (5, None, "12 !")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    kept = lambda docs: {r["doc_id"] for r in in_a_known_language(spark, docs, "").collect()}
    assert kept(docs) == {0, 1, 2, 3}
    assert kept(docs.selectExpr("doc_id", "CAST(NULL AS string) AS lang", "text")) == {0, 1, 2, 3, 4}


def test_toxicity_tolerates_inserted_characters():
    toxic = [f"{prose(i, 30)} grumblewort {prose(i + 500, 30)} grumblewort" for i in range(60)]
    machine = trained(toxic, [prose(i + 1000, 60) for i in range(120)])
    clean, plain, gapped, nothing = machine.scores(
        pa.array([prose(7, 60), prose(7, 60) + " grumblewort grumblewort", prose(7, 60) + " grum.blexwort grumbble-wort", None])
    )
    assert clean < 0.5 < plain and clean < 0.5 < gapped and 0 <= nothing < 0.5


def test_main_text_of_a_page():
    page = (
        "<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class='ad'>Buy now.</div><article><h1>Head"
        "</h1><p>One &amp; two,\n three.<p>More <b>text</b>.</article><div id=comments><p>I disagree.</p></div><footer>F</footer>"
    )
    assert main_text(page) == "Head\nOne & two, three.\nMore text."
    assert main_text(None) == main_text("") == main_text("<script>x</script>") == ""
    body = "<p>A long body, with marks. And more, of some length.</p>" * 3
    assert main_text(f"<div class=text>{body}</div><article><h3>Next</h3>Teaser.</article>").count("long body") == 3
    assert "Teaser" not in main_text(f"<div class=text>{body}</div><article><h3>Next</h3>Teaser.</article>")
    assert not re.search("menu", main_text("<div class=menu>menu</div><div><p>Long text, with marks. And more.</p></div>"))
