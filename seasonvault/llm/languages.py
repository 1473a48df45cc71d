"""Languages of documents, each seen as a mixture of languages.

The chance of every byte trigram in every language is counted over all labelled documents. For a
document, expectation-maximisation then estimates what share of its trigrams each language wrote.
Languages are added to the mixture only while the gain in likelihood outweighs a penalty per language,
so a name or a quotation does not make a document bilingual.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault.llm.hashing import chunks, text_bytes
from seasonvault.llm.tables import corpus_table

UNDETERMINED = "und"
# Trigrams are counted in so many cells, which bounds the model to this many numbers per language.
CELLS = 1 << 16
TURNS = 12
# Letters, and numbers such as ½, which are told apart by their category.
LETTERS = re.compile(r"[^\W\d_]+")

# Bytes as counted: A-Z lower-cased, all other ASCII one mark between words, the rest as it is.
CODES = np.zeros(256, dtype=np.uint32)
CODES[97:123] = CODES[65:91] = np.arange(97, 123)
CODES[128:] = np.arange(128, 256)


def has_letter(text: str) -> bool:
    """Whether any character is of a Unicode letter category."""
    return any(any(map(str.isalpha, found[0])) for found in LETTERS.finditer(text))


def trigram_cells(texts: pa.Array) -> Iterator[np.ndarray]:
    """The cells of each text's trigrams, without those that hold two marks between words."""
    data, starts = text_bytes(texts)
    for first, last in chunks(starts):
        codes = np.append(CODES[data[starts[first] : starts[last]]], [0, 0]).astype(np.uint32)
        a, b, c = codes[:-2], codes[1:-1], codes[2:]
        cells = (((a << 16 | b << 8 | c) * np.uint32(2654435761)) >> np.uint32(16)).astype(np.uint16)
        good = (b > 0) & ((a > 0) | (c > 0))
        for i in range(first, last):
            own = slice(starts[i] - starts[first], max(starts[i], starts[i + 1] - 2) - starts[first])
            yield cells[own][good[own]]


def language_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``labelled`` (lang, text) and the chance of each cell in each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, cells in zip(batch.column(0).to_pylist(), trigram_cells(batch.column(1))):
                if lang not in sums:
                    sums[lang] = np.zeros(CELLS, np.int64)
                sums[lang] += np.bincount(cells, minlength=CELLS)
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], ["lang", "cell", "n"]
            )

    rows = labelled.select(F.col("lang").cast("string"), "text").where("lang IS NOT NULL")
    counts = rows.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    found = counts.toArrow()  # CELLS rows per language at most
    names = sorted(set(found["lang"].to_pylist()))
    chances = np.full((len(names), CELLS), 0.1)
    at = np.searchsorted(names, found["lang"].to_pylist()) if names else np.zeros(0, int)
    chances[at, found["cell"].to_numpy()] += found["n"].to_numpy()
    return names, chances / chances.sum(axis=1, keepdims=True)


def mixture(chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the rows of ``chances`` that best explain ``counts``, and their log-likelihood."""
    shares = np.full(len(chances), 1 / len(chances))
    if len(chances) > 1:
        total = counts.sum()
        for _ in range(TURNS):
            shares = shares * (chances @ (counts / (shares @ chances))) / total
    return shares, float(counts @ np.log(shares @ chances))


def proportions(cells: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The share of each language in a text; languages outside the selected set have none.

    The set starts with the likeliest single language. Of the others, those that a mixture of all
    gives a share are tried in turn, the largest first. A text too short for a trigram tells nothing, so all
    languages share it evenly.
    """
    if not len(cells):
        return np.full(len(chances), 1 / len(chances))
    used, counts = np.unique(cells, return_counts=True)
    own = chances[:, used]
    alone = np.log(own) @ counts
    best = [int(np.argmax(alone))]
    shares, likelihood = np.ones(1), alone[best[0]]
    if len(own) > 1:
        together, _ = mixture(own, counts)
        penalty = 2 * np.log(len(cells) + 1)
        for lang in np.argsort(-together):
            if lang not in best and together[lang] > 0.02:
                tried, gained = mixture(own[[*best, lang]], counts)
                if gained - likelihood <= penalty:
                    break
                best, shares, likelihood = [*best, int(lang)], tried, gained
    found = np.zeros(len(chances))
    found[best] = shares
    return found


def identified(
    docs: DataFrame, names: list[str], chances: np.ndarray, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: id, lang_pred (its main language), score (that language's share), languages and fit.

    ``languages`` maps every language of the document to its share. ``fit`` tells how much better they explain a
    trigram of the text than pure chance does, as a logarithm: below 0 the text is in none of them. It is null
    without a letter, and 0 if the model knows no language. Null texts and texts without a letter
    are ``und`` with score 0 and no languages, as is everything if the model knows no language.
    """
    texts = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"))
    model = docs.sparkSession.sparkContext.broadcast(chances.astype(np.float32))  # 256 KB per language

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.value.astype(np.float64)
        for batch in batches:
            main, score, shares, fit = [], [], [], []
            for text, cells in zip(batch.column(1), trigram_cells(batch.column(1))):
                letter = has_letter(text.as_py() or "")
                if not names or not letter:
                    fit.append(0.0 if letter else None)
                    main.append(UNDETERMINED), score.append(0.0), shares.append([])
                    continue
                found = proportions(cells, table)
                own = np.flatnonzero(found)
                fit.append(float(np.log(CELLS * (found[own] @ table[np.ix_(own, cells)])).mean()) if len(cells) else 0.0)
                main.append(names[int(np.argmax(found))])
                score.append(min(1.0, float(found.max())))
                shares.append([(names[i], float(found[i])) for i in own])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(main), pa.array(score),
                    pa.array(shares, pa.map_(pa.string(), pa.float64())), pa.array(fit, pa.float64()),
                ],
                [batch.schema.names[0], "lang_pred", "score", "languages", "fit"],
            )

    key = texts.schema[0]
    schema = f"`{key.name}` {key.dataType.simpleString()}, lang_pred string, score double, languages map<string,double>, fit double"
    return texts.mapInArrow(identify, schema)


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document is kept back from training: one of ``parts`` parts, dealt by a checksum of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document of a corpus folder, learnt from three quarters of them."""
    docs = corpus_table(spark, folder, "documents")
    names, chances = language_model(docs.where(~held_out("doc_id", 4, 2)))
    found = identified(docs, names, chances)
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "languages")
