"""Secrets in texts, found through a ledger of scanned contents.

Every version of a text is addressed by the SHA-256 of its content. A ledger says which contents were
scanned by which version of the rules, and with what findings. A run scans only pairs it does not hold,
once each however many rows share the content, and joins all findings back to the rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault.llm.tables import broadcast_if_small, corpus_table, settled

# Kind, pattern, group that must be long enough, its least length. Order settles ties in a report.
RULES = (
    (
        "assign",
        re.compile(
            r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A
        ),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"), 0, 1),
    ("web_token", re.compile(r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"), 0, 1),
    ("url_login", re.compile(r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/:@]{1,100}@"), 0, 1),
)
BASE = ("assign", "access", "hex")
# Raise it with every change of RULES, so that old contents are scanned again.
RULES_VERSION = 1

LEDGER = "content binary, rules int, spans array<struct<kind:string,start:int,end:int>>"


def secret_spans(text: str) -> list[dict]:
    """Kind, start and end (exclusive, in characters) of each finding, by start, then kind as in RULES."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(RULES):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), order, {"kind": kind, "start": match.start(), "end": match.end()}))
    return [span for *_, span in sorted(found, key=lambda f: f[:2])]


def scan(
    docs: DataFrame, ledger: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """(findings, new ledger rows) of a table, given the ``ledger`` of earlier runs.

    Findings have the id, content (SHA-256) and spans of every row; a null text counts as empty. The new
    rows, of schema LEDGER, are to be appended to the ledger. An id may have several
    versions, each with its own findings; only rows equal in id and text may be scanned more than once.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    content = F.unhex(F.sha2(text.cast("binary"), 256)).alias("content")
    rows = settled(docs.select(F.col(id_column).alias("_id"), content), "contents")
    unseen = rows.groupBy("content").agg(F.min("_id").alias("_id"))
    if ledger is not None:
        seen = ledger.where(F.col("rules") == RULES_VERSION).select("content")
        unseen = unseen.join(seen, "content", "left_anti")
    unseen = broadcast_if_small(settled(unseen, "unseen"))
    waiting = docs.select(F.col(id_column).alias("_id"), content, text.alias("text")).join(unseen, ["_id", "content"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = pa.array([secret_spans(t.as_py()) for t in batch.column(1)], kind)
            rules = pa.array([RULES_VERSION] * batch.num_rows, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), rules, spans], ["content", "rules", "spans"])

    new = settled(waiting.select("content", "text").mapInArrow(read, LEDGER), "ledger")
    known = new if ledger is None else new.union(ledger.where(F.col("rules") == RULES_VERSION).select(new.columns))
    known = known.where(F.size("spans") > 0).select("content", "spans").dropDuplicates(["content"])
    nothing = F.array().cast(new.schema["spans"].dataType)
    found = rows.join(known, "content", "left")
    return found.select(F.col("_id").alias(id_column), "content", F.coalesce("spans", nothing).alias("spans")), new


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of a corpus folder: counts by kind and where they stand."""
    found, _ = scan(corpus_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
