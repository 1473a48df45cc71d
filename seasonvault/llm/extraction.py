"""Main text of web pages by tag-path ratios.

The text of a page lies in blocks, each reached from the root by a path of block elements. Text
length and punctuation are summed per path. Paths of running text hold much of both in few blocks;
paths of menus and notices hold little. The two ratios are smoothed over neighbouring paths, fused,
and paths above the page's threshold are its content. Elements that by their meaning never hold
content, or mark it, weigh in before the threshold; those that mark it, by their share of the text.
"""

from __future__ import annotations

import html as references
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault.llm.tables import corpus_table

# Elements whose content is not text of the page.
RAW = "script|style|template|noscript|textarea|title|iframe|svg|select|object|canvas"
# Elements that end the block before them.
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol "
    "p pre search section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = {"hr"}
# An opening tag ends these open elements, up to the nearest of the elements named after them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "body": ({"head"}, {"html"}),
}
# Elements, roles and name parts of what surrounds an article.
ASIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head", "search", "fieldset"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form"}
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|notification|alert|"
    r"popup|modal|overlay|newsletter|subscribe|subscription|signup|login|comments?|commentlist|disqus|replies|"
    r"respond|sidebar|widget|menu|navbar|nav|navigation|breadcrumbs?|pagination|pager|footer|header|masthead|"
    r"related|recommended|share|sharing|social|tags|copyright|disclaimer)(?:$|[\s_-])",
    re.I,
)
# Names of what holds an article; beside them, a name of the list above describes the layout.
CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story", "text"}
# What a name starts with that only says which surroundings there are.
LAYOUT = ("has-", "with-", "no-", "without-", "is-")
CONTENT = {"article", "main"}
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{RAW})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?:>|\Z)|[^>]*(?:>|\Z))"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟،]")
# Weights of neighbouring paths in smoothing.
SMOOTH = np.array([0.05, 0.2, 0.5, 0.2, 0.05])
# What a path gains by lying in an element that marks the article; the best path has 1 without it.
MARKED = 0.2
# The share of the content paths' text that the element around the article holds.
HOLDS = 0.8


def set_aside(tag: str, attributes: str, open_tags: list[str]) -> bool:
    """Whether an element surrounds the article, by its kind, role, class or id."""
    if tag in ASIDE or (tag == "header" and not CONTENT & set(open_tags)):
        return True
    if tag in CONTENT or tag in ("html", "body"):
        return False
    values = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if "=" in attributes else {}
    if values.get("role", "").lower() in ASIDE_ROLES:
        return True
    given = " ".join(values.get(k, "") for k in ("class", "id")).lower().split()
    return not CONTENT_NAMES & set(given) and any(ASIDE_NAMES.search(n) and not n.startswith(LAYOUT) for n in given)


def page_blocks(page: str) -> list[tuple[str, bool, float, str, tuple[int, ...]]]:
    """(path, set aside, share of link text, text, elements around it) of each block of a page, in page order."""
    found, parts, linked = [], [], 0
    path: list[tuple[str, bool, int]] = []
    in_link, at = False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            tags = "/".join(tag for tag, _, _ in path)
            around = tuple(number for _, _, number in path)
            found.append((tags, any(aside for _, aside, _ in path), min(1.0, linked / len(text)), text, around))
        parts.clear()
        linked = 0

    for token in [*TOKEN.finditer(page), None]:
        text = page[at : token.start() if token else len(page)]
        if text:
            text = references.unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) if in_link else 0
        if token is None:
            break
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close()
            names = [name for name, _, _ in path]
            if token["end"]:
                if tag in names:
                    del path[len(names) - 1 - names[::-1].index(tag) :]
            elif tag not in EMPTY:
                if "p" in names[-1:]:
                    path.pop()
                closed, limits = ENDS.get(tag, ((), ()))
                for i in range(len(path) - 1, -1, -1):
                    if path[i][0] in limits:
                        break
                    if path[i][0] in closed:
                        del path[i:]
                        break
                path.append((tag, set_aside(tag, token["rest"] or "", [name for name, _, _ in path]), at))
    close()
    return found


def main_text(page: str | None) -> str:
    """The content of a page, one block per line; empty if it has none.

    The scores of tag paths select the paths that carry the article. The innermost element around most of their text
    holds the article, and all in it belongs to it: quotations, lists, tables and headings too, whatever their paths
    score. Only what is set aside stays out.
    """
    blocks = page_blocks(page or "")
    paths: dict[tuple[str, bool], list[float]] = defaultdict(lambda: [0, 0, 0, 0])
    for path, aside, links, text, _ in blocks:
        sums = paths[path, aside]
        sums[0] += 1
        sums[1] += len(text)
        sums[2] += len(PUNCTUATION.findall(text))
        sums[3] += links * len(text)
    if not paths:
        return ""
    count, length, marks, links = np.array(list(paths.values()), dtype=float).T
    smooth = lambda x: np.convolve(np.pad(x, 2, mode="edge"), SMOOTH, mode="valid")
    fused = smooth(length / count) * smooth(1 + marks / count) * (1 - links / length)
    aside = np.array([a for _, a in paths])
    marked = np.array([not a and bool(CONTENT & set(p.split("/"))) for p, a in paths])
    fused = np.where(aside, 0.0, fused)
    fused = fused / max(fused.max(), 1e-9)
    # An element that marks the article counts as much as it holds of the text: one with a teaser says little.
    share = length[marked].sum() / max(length[~aside].sum(), 1)
    # Headings are short but belong to the article; lists of links in it mostly do not.
    fused = np.where(marked, share * (fused + MARKED * (1 - 0.9 * links / length)), (1 - share) * fused)
    content = {key for key, score in zip(paths, fused) if score > 0.1 * fused.max()}
    inside: dict[int, int] = defaultdict(int)
    depths: dict[int, tuple[int, bool]] = {}
    for path, a, _, text, around in blocks:
        for depth, (number, tag) in enumerate(zip(around, path.split("/"))):
            depths[number] = depth, tag in ("html", "body")
            inside[number] += len(text) * ((path, a) in content)
    most = HOLDS * sum(len(text) for path, a, _, text, _ in blocks if (path, a) in content)
    holder = max((n for n in inside if inside[n] >= most), key=lambda n: depths[n][0], default=None)
    # The page as a whole also holds what surrounds the article, and that is mostly links.
    whole_page = holder is None or depths[holder][1]
    return "\n".join(
        text
        for path, a, links, text, around in blocks
        if (path, a) in content
        or not a and (links < 0.5 if whole_page else holder in around)
    )


def extracted_pages(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """One row per page: its id, url and text, the whole main text.

    White space inside a block becomes one space, character references are decoded, and blocks are joined
    by line feeds. A null or empty page, and one with no content path, gives an empty text. Repeated rows
    are kept; other columns are ignored.
    """
    source = pages.select(F.col(id_column), F.col(url_column), F.col(html_column).cast("string").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], batch.schema.names)

    return source.mapInArrow(extract, source.schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a corpus folder, with its length in characters."""
    found = extracted_pages(corpus_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
