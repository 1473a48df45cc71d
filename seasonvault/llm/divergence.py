"""How far the sources of each language differ in the words they use.

A translate table lower-cases letters and blanks separators in one pass over a document's bytes, splitting gives its
terms, and one Counter per document gives frequencies and document counts. Tasks add these up by group before
anything is shuffled, so each task sends a term once per group, however common it is.

Everything is counted in integers, so results do not depend on how the rows are dealt.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonvault.llm.tables import corpus_table, settled

LEAST_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
# Shares are stated in parts of this.
WHOLE = 1_000_000_000
# Terms that a task holds before it passes them on.
HELD = 1_000_000

# Letters become lower case, other characters below 128 blanks; all bytes of other characters stay.
TERMS = bytes(ord(chr(b).lower()) if chr(b) in string.ascii_letters else 32 for b in range(128)) + bytes(range(128, 256))


def counted_terms(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term by group, from documents (lang, source, text), in parts to add up.

    Every group also comes once per task with a null term.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents: dict[tuple, Counter] = defaultdict(Counter)
        more: dict[tuple, Counter] = defaultdict(Counter)  # occurrences beyond the first in a document
        held = 0
        for batch in batches:
            langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for group, text in zip(zip(langs, sources), batch.column(2).cast(pa.binary())):
                terms = Counter((text.as_py() or b"").translate(TERMS).split())
                documents[group].update(terms.keys())
                more[group].update({term: n - 1 for term, n in terms.items() if n > 1})
                held += len(terms)
            if held > HELD:
                held = sum(map(len, documents.values()))
                if held > HELD:
                    yield from rows(documents, more)
                    documents.clear()
                    more.clear()
                    held = 0
        yield from rows(documents, more)

    def rows(documents: dict[tuple, Counter], more: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in documents.items():
            repeated = more[lang, source]
            terms = pa.array([None, *found], pa.binary()).cast(pa.string())
            counts = [0, *(n + repeated[term] for term, n in found.items())]
            columns = [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms]
            columns += [pa.array(counts, pa.int64()), pa.array([0, *found.values()], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "documents"])

    return docs.mapInArrow(count, "lang string, source string, term string, count long, documents long")


def share(count: Column | str, total: str = "total", terms: str = "terms") -> Column:
    """The smoothed share of a term in its group, at least 1."""
    count = F.col(count) if isinstance(count, str) else count
    parts = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    whole = (F.col(total) + SMOOTHING * F.col(terms)).cast("decimal(20,0)")
    return F.call_function("div", parts, whole) + 1


def distances(terms: DataFrame) -> DataFrame:
    """Sums of differences between sources (a, b: numbers), from one row per term: lang, shares by source number."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            cuts = [i for i in range(len(langs)) if not i or langs[i] != langs[i - 1]]
            for a, b in zip(cuts, [*cuts[1:], len(langs)]):
                shares = batch.column(1).slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
                between = np.array([np.abs(shares - own[:, None]).sum(0) for own in shares.T])
                sums[langs[a]] = sums.get(langs[a], 0) + between
        for lang, between in sums.items():
            a, b = np.nonzero(between)
            columns = [pa.repeat(lang, len(a)), pa.array(a), pa.array(b), pa.array(between[a, b])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "value"])

    found = terms.select("lang", "shares").mapInArrow(add, "lang string, a long, b long, value long")
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """What sets each source apart within its language: lang, source, part, item, value and rank.

    A term is a run of letters A-Z, in either case, and of characters beyond ASCII. Each language keeps the terms
    in at least ``least_documents`` of its documents. A group's share of a term is smoothed and stated in billionths.
    Part ``pair`` has every other source of the language, the value being the sum of differences in share over all
    kept terms. Part ``term`` has the ``top_terms`` terms that the source uses most beyond the language's share.
    Ranks go by value, then by item.

    Null texts, languages and sources count as ''. Sources without any kept term are compared as well. Repeated rows
    count as often as they occur, extra columns are ignored, and an empty table gives an empty result. The list of a
    language's sources is held by each task, as the result has a row for any two of them.
    """
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    parts = counted_terms(docs.select(*names))
    sums = [F.sum(c).alias(c) for c in ("count", "documents")]
    counts = settled(parts.groupBy("lang", "source", "term").agg(*sums), "terms")
    common = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(*sums)
    common = common.where(F.col("documents") >= least_documents).select("lang", "term", F.col("count").alias("lang_count"))
    common = settled(common, "common")
    kept = settled(counts.drop("documents").join(common, ["lang", "term"]), "kept")

    langs = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = counts.where("term IS NULL").select("lang", "source")
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = settled(groups.fillna(0, ["total", "terms", "lang_total"]), "groups")

    # Each language's sources in order, with the share of a term that the source does not use.
    absent = F.when(F.col("terms") > 0, share(F.lit(0))).otherwise(0)
    sources = F.sort_array(F.collect_list(F.struct("source", absent.alias("share")))).alias("sources")
    sources = settled(groups.groupBy("lang").agg(sources), "sources")
    shares = kept.join(groups, ["lang", "source"]).withColumn("share", share("count"))
    shares = settled(shares, "shares")
    used = shares.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "share"))).alias("used"))
    rows = F.transform("sources", lambda s: F.coalesce(F.element_at("used", s["source"]), s["share"])).alias("shares")
    apart = distances(used.join(sources, "lang").select("lang", rows))

    own = sources.select("lang", "sources", F.posexplode("sources").alias("a", "own"))
    pairs = own.select("lang", "a", "own", F.posexplode("sources").alias("b", "other")).where("a <> b")
    pairs = pairs.join(apart, ["lang", "a", "b"], "left")
    value = F.coalesce("value", F.lit(0)).alias("value")
    pairs = pairs.select("lang", "own.source", F.lit("pair").alias("part"), F.col("other.source").alias("item"), value)
    above = (F.col("share") - share("lang_count", "lang_total")).alias("value")
    terms = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above)

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = pairs.withColumn("rank", place)
    return ranked.union(terms.where("value > 0").withColumn("rank", place).where(F.col("rank") <= top_terms))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of a corpus folder's documents differ, and by which terms."""
    return source_divergence(corpus_table(spark, folder, "documents"))
