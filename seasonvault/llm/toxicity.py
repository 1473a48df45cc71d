"""Toxicity of texts by a support vector machine over words with a gapped subsequence kernel.

Two words are alike by the character triples they share, also where other characters stand between,
at a discount for each gap. So an insult with an inserted or repeated character, or with punctuation
between its letters, stays close to the insult. The machine is trained on words of labelled texts
through their kernel values with a set of landmark words (the Nyström method), which keeps training
small. A text is judged by its most insulting words.

A trained machine is one weight per hashed triple, so scoring takes a few array operations a character.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault.llm.hashing import chunks, text_bytes
from seasonvault.llm.languages import held_out
from seasonvault.llm.tables import corpus_table

# Places of the second and third character of a triple, behind its first, and the weight of each gap.
GAPS = [(i, j) for j in range(2, 5) for i in range(1, j)]
DECAY = 0.7
WEIGHTS = np.array([DECAY ** (j - 2) for _, j in GAPS])
CELLS = 1 << 18
# Training is bounded: so many labelled texts of either kind, training words and landmarks at most.
SAMPLE = {1: 2000, 0: 4000}
TRAINING_WORDS = 16_000
LANDMARKS = 300
# Turns of choosing the words that make texts toxic, and how many a toxic text gives.
TURNS = 3
WORDS_PER_TEXT = 4
# A text's features: means of its highest 1, 2, 4 and 8 word values.
HIGHEST = (1, 2, 4, 8)
THRESHOLD = 0.7

# Characters as compared: letters and digits in lower case; ASCII punctuation is left out of words.
SPACES = [9, 10, 11, 12, 13, 32]
CODES = np.zeros(256, dtype=np.uint32)
CODES[97:123] = CODES[65:91] = np.arange(97, 123)
CODES[48:58] = np.arange(48, 58)
CODES[128:] = np.arange(128, 256)
CODES[SPACES] = 1


def word_triples(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cells of the triples that start at each character, where words start, and words before each text.

    The last array holds the codes. A word's characters stand between marks, so that its beginning
    and end count in triples. Triples that would leave the word have cell 0, which weighs nothing.
    """
    codes = CODES[data]
    kept = codes > 0
    before = np.concatenate([[0], np.cumsum(kept)])[starts]
    # A mark in front of each text and at the end parts the last word of a text from the next one's first.
    codes = np.insert(codes[kept], before, 1)
    before = before + np.arange(len(before))
    mark = codes == 1
    doubled = np.append(mark[:-1] & mark[1:], False)
    doubled[-1] = False
    shift = np.concatenate([[0], np.cumsum(doubled)])
    before = before - shift[before]
    codes = codes[~doubled]
    mark = codes == 1
    first = np.flatnonzero(mark)[:-1]
    end = np.flatnonzero(mark)[1:]
    reach = np.repeat(end, end - first)  # the mark that ends the word of each character
    at = np.arange(len(reach))
    padded = np.append(codes, np.zeros(4, np.uint32))
    cells = np.empty((len(GAPS), len(reach)), np.uint32)
    for g, (i, j) in enumerate(GAPS):
        triple = padded[at] << 16 | padded[at + i] << 8 | padded[at + j]
        cell = 1 + ((triple * np.uint32(2654435761)) >> np.uint32(14)) % np.uint32(CELLS - 1)
        cells[g] = np.where(at + j <= reach, cell, 0)
    return cells, first, np.searchsorted(first, before), codes


def word_values(cells: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The value of each word: the sum of its triples' weights, divided by the length of its triple vector."""
    if not len(first):
        return np.zeros(0)
    total, size = np.zeros(cells.shape[1]), np.zeros(cells.shape[1])
    for row, weight in zip(cells, WEIGHTS):
        total += weight * weights[row]
        size += weight**2 * (row > 0)
    return np.add.reduceat(total, first) / np.sqrt(np.maximum(np.add.reduceat(size, first), 1))


def text_features(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """For each text the means of its highest word values; -1 stands in for missing words."""
    data, starts = text_bytes(texts)
    found = np.full((len(texts), len(HIGHEST)), -1.0)
    for a, b in chunks(starts):
        cells, first, before, _ = word_triples(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
        values = word_values(cells, first, weights)
        for i in range(b - a):
            own = values[before[i] : before[i + 1]]
            own = np.concatenate([own, np.full(max(0, HIGHEST[-1] - len(own)), -1.0)])
            top = np.sort(np.partition(own, len(own) - HIGHEST[-1])[-HIGHEST[-1] :])[::-1]
            found[a + i] = [top[:n].mean() for n in HIGHEST]
    return found


def training_words(texts: list[str]) -> dict[str, int]:
    """Words, as compared, and in how many of ``texts`` each occurs."""
    counts: dict[bytes, int] = {}
    table = bytes(int(c) if c != 1 else 32 for c in CODES)
    drop = bytes(i for i in range(256) if CODES[i] == 0)
    for text in texts:
        for word in set(text.encode().translate(table, drop).split()):
            counts[word] = counts.get(word, 0) + 1
    return {w.decode("utf-8", "ignore"): n for w, n in counts.items() if 3 <= len(w) <= 40}


def support_vectors(features: np.ndarray, signs: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps over the rows inside the margin."""
    weights = np.zeros(features.shape[1])
    inside = np.ones(len(features), bool)
    for _ in range(30):
        x, c = features[inside], cost[inside, None]
        weights = np.linalg.solve(x.T @ (c * x) + ridge * np.eye(x.shape[1]), x.T @ (c[:, 0] * signs[inside]))
        now = signs * (features @ weights) < 1
        if (now == inside).all():
            break
        inside = now
    return weights


@dataclass
class Machine:
    """Weights of hashed triples for words, and of text features (and a constant) for texts."""

    triples: np.ndarray
    features: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        found = text_features(texts, self.triples)
        return 1 / (1 + np.exp(-np.clip(found @ self.features[:-1] + self.features[-1], -30, 30)))


def logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression, the constant last."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * weights
        weights += np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 0.1 * np.eye(x.shape[1]), slope)
    return weights


def trained(toxic: list[str], harmless: list[str]) -> Machine:
    """A machine fitted to whole texts of either kind.

    It is not known which words make a text toxic. To begin with, they are those that occur in toxic texts far
    more often than in harmless ones. Each turn then takes, from every toxic text, the words that the machine
    finds most insulting, and against them the words of harmless texts that it is most wrong about. Half of
    the texts serve this; the other half weigh the features of texts.
    """
    nothing = Machine(np.zeros(CELLS), np.append(np.zeros(len(HIGHEST)), -5.0))
    if not toxic or not harmless:
        return nothing
    texts = [list(training_words([t])) for t in dict.fromkeys(toxic[::2])]
    bad, good = Counter(w for t in texts for w in t), Counter(training_words(list(dict.fromkeys(harmless[::2]))))
    share = len(toxic) / (len(toxic) + len(harmless))

    def suspect(word: str) -> bool:
        return bad[word] * (1 - share) > 10 * good[word] * share

    excess = {w: n * (1 - share) - good[w] * share - 2 * np.sqrt(n + good[w]) for w, n in bad.items() if suspect(w)}
    insults = sorted((w for w, e in excess.items() if e > 0), key=lambda w: (-excess[w], w))
    insults = insults or sorted(excess, key=lambda w: (-excess[w], w))[:20]
    common = sorted(good, key=lambda w: (-good[w], w))[: TRAINING_WORDS // 4]
    others = [*common, *sorted(good, key=hash_order)[: TRAINING_WORDS // 4]]
    triples = np.zeros(CELLS)
    for _ in range(TURNS):
        insults = insults[: TRAINING_WORDS // 2]
        taken = set(insults)
        others = [w for w in dict.fromkeys(others) if w not in taken]
        if not insults or not others:
            return nothing
        triples = word_machine(insults, others)
        value = dict(zip([*bad, *good], values_of([*bad, *good], triples)))
        top = Counter(w for t in texts for w in sorted(filter(suspect, t), key=value.get)[-WORDS_PER_TEXT:])
        floor = np.quantile([value[w] for w in good], 0.999)
        insults = [w for w, _ in top.most_common() if value[w] > floor] or insults
        others = [*sorted(good, key=value.get)[-TRAINING_WORDS // 3 :][::-1], *common[: TRAINING_WORDS // 6]]
    rest = toxic[1::2] + harmless[1::2]
    labels = np.array([1.0] * len(toxic[1::2]) + [0.0] * len(harmless[1::2]))
    return Machine(triples, logistic(text_features(pa.array(rest, pa.string()), triples), labels))


def values_of(words: list[str], triples: np.ndarray) -> np.ndarray:
    """The value of each of ``words``."""
    data, starts = text_bytes(pa.array(words, pa.string()))
    found = []
    for a, b in chunks(starts):
        cells, first, _, _ = word_triples(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
        found.append(word_values(cells, first, triples))
    return np.concatenate(found)


def word_machine(insults: list[str], others: list[str]) -> np.ndarray:
    """Weights of triples that part ``insults`` from ``others``, from kernel values with landmarks of both."""
    words = insults + others
    signs = np.array([1.0] * len(insults) + [-1.0] * len(others))
    step = max(1, len(others) // (LANDMARKS // 2))
    marks = insults[: LANDMARKS // 2] + others[::step][: LANDMARKS // 2]

    data, starts = text_bytes(pa.array(marks))
    cells, first, _, _ = word_triples(data, starts)
    used, at = np.unique(cells, return_inverse=True)
    at = at.reshape(cells.shape)
    vectors = np.zeros((len(used), len(marks)))
    word = np.searchsorted(first, np.arange(cells.shape[1]), side="right") - 1
    for row, weight in zip(at, WEIGHTS):
        np.add.at(vectors, (row, word), weight)
    vectors[used == 0] = 0
    vectors /= np.sqrt(np.maximum(squared_sizes(cells, first), 1))

    data, starts = text_bytes(pa.array(words))
    kernel = np.zeros((len(words), len(marks)))
    for a, b in chunks(starts, 1 << 14):
        cells, first, _, _ = word_triples(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
        found = np.searchsorted(used, cells)
        found[found == len(used)] = 0
        known = (used[found] == cells) & (cells > 0)
        sums = np.zeros((cells.shape[1], len(marks)))
        for row, ok, weight in zip(found, known, WEIGHTS):
            sums[ok] += weight * vectors[row[ok]]
        kernel[a:b] = np.add.reduceat(sums, first, axis=0) / np.sqrt(np.maximum(squared_sizes(cells, first), 1))[:, None]

    values, axes = np.linalg.eigh(kernel_of(marks, words, kernel))
    good_axes = values > 1e-6 * values.max()
    root = axes[:, good_axes] / np.sqrt(values[good_axes])
    features = np.column_stack([kernel @ root, np.ones(len(words))])
    cost = np.where(signs > 0, len(others) / len(insults), 1.0)
    weights = support_vectors(features, signs, np.minimum(cost, 20.0))
    triples = np.zeros(CELLS)
    triples[used] = vectors @ (root @ weights[:-1])
    triples[0] = 0
    return triples


def hash_order(word: str) -> int:
    """An order of words that has nothing to do with their spelling, the same in every process."""
    return int.from_bytes(word.encode()[::-1], "little") * 0x9E3779B97F4A7C15 % (1 << 64)


def squared_sizes(cells: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The squared length of each word's triple vector."""
    return np.add.reduceat(((cells > 0) * (WEIGHTS**2)[:, None]).sum(axis=0), first)


def kernel_of(marks: list[str], words: list[str], kernel: np.ndarray) -> np.ndarray:
    """The kernel matrix of the landmarks, which are all among ``words``."""
    row = {w: i for i, w in enumerate(words)}
    own = kernel[[row[m] for m in marks]]
    return (own + own.T) / 2


def labelled_sample(docs: DataFrame, labels: DataFrame, kind: int) -> list[str]:
    """Whole texts of up to SAMPLE[kind] documents with that toxic label, chosen by a hash of their ids."""
    ids = labels.where(F.col("toxic") == kind).select("doc_id").distinct()
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE[kind])
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(ids), "doc_id").collect()
    return [r["text"] for r in sorted(rows, key=lambda r: str(r["doc_id"]))]


def scored(docs: DataFrame, machine: Machine, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and score (0 to 1, higher: likelier toxic) of every row; null and empty texts are scored as wordless."""
    texts = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"))
    model = docs.sparkSession.sparkContext.broadcast(machine)  # CELLS numbers

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(model.value.scores(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], [batch.schema.names[0], "score"])

    key = texts.schema[0]
    return texts.mapInArrow(score, f"`{key.name}` {key.dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of a corpus folder, learnt from two thirds of its labels."""
    docs, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    known = labels.where(~held_out("doc_id", 3, 1))
    machine = trained(labelled_sample(docs, known, 1), labelled_sample(docs, known, 0))
    found = scored(docs, machine)
    return found.select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
