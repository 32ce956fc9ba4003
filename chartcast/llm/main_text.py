"""Extracting the main text of web pages as a maximum-scoring subsequence.

A page is read as a row of words and tags. Words score by how often words in such a part of
a page belong to the article, tags cost by how seldom they stand inside one, and both
weights are learned from pages that mark their article. One linear scan then finds the
contiguous region with the highest score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcast.llm.tables import read

# Pages that the weights are learned from, at most.
LABELLED_PAGES = 200

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|textarea|title|noscript|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'"<>])*+)>|<[!?][^<>]*>|(?P<text>[^<]+|<)""",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Elements that hold parts of a page; others only format the text inside one.
PARTS = set("html head body main article section div aside nav header footer form menu dialog ul ol table figure button select".split())
# Elements that begin and end a block of text.
BLOCKS = PARTS | set("p h1 h2 h3 h4 h5 h6 li dl dt dd pre blockquote tr td th figcaption hr address details summary".split())
# Parts that are never main text, by element or by a word of their class, id or role.
ASIDE = set("head nav aside header footer form menu dialog button select".split())
# Elements without content or, for headings, whose names describe their looks.
UNNAMED = set("area base br col embed hr img input link meta param source track wbr h1 h2 h3 h4 h5 h6".split())
# Elements that also end where the next of their kind begins.
UNCLOSED = set("p li dt dd tr td th".split())
ASIDE_NAMES = re.compile(
    r"(?i)(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|menu|modal|nav|navbar"
    r"|navigation|newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|social|sponsored|subscribe|widget)(?![a-z])"
)


def tokens(html: str) -> Iterator[tuple[str, str, str, bool]]:
    """Tags and texts of a page: kind, value, the part that it stands in, and whether that part is an aside."""
    open_parts: list[tuple[str, str, bool]] = [("", "", False)]
    for match in TOKEN.finditer(html):
        if match["text"]:
            yield "text", match["text"], *open_parts[-1][1:]
        elif match["tag"]:
            tag = match["tag"].lower()
            within, part, aside = open_parts[-1]
            if match["end"]:
                if any(part[0] == tag for part in open_parts):
                    while open_parts.pop()[0] != tag:
                        pass
            else:
                if within in UNCLOSED and (tag == within or within == "p" and tag in BLOCKS):
                    open_parts.pop()
                    within, part, aside = open_parts[-1]
                names = " ".join("".join(found) for found in NAMES.findall(match["attributes"]))
                if tag in PARTS:
                    open_parts.append((tag, f"{tag} {names}".strip(), aside or tag in ASIDE or bool(ASIDE_NAMES.search(names))))
                elif tag == within or tag not in UNNAMED and ASIDE_NAMES.search(names):
                    # Such an element, and those of its kind inside it, stand in the same part but are asides.
                    open_parts.append((tag, part, True))
            yield "tag", tag, *open_parts[-1][1:]


def learn_weights(pages: list[str]) -> dict[tuple[str, str], float]:
    """For tags and for parts of pages, the share of tags or words there that lies inside a marked article."""
    inside, total = defaultdict(int), defaultdict(int)
    for html in pages:
        depth = 0
        row = list(tokens(html))
        for kind, value, part, _ in row:
            depth = 1 if part.startswith("article") else 0 if part.split(" ")[0] in ("", "html", "body") else depth
            key, n = (("tag", value), 1) if kind == "tag" else (("part", part), len(value.split()))
            inside[key] += depth * n
            total[key] += n
    return {key: inside[key] / n for key, n in total.items() if n}


def main_text_of(html: str, weights: dict[tuple[str, str], float]) -> str:
    """Blocks of the best region, a line each. Asides inside the region are left out."""
    row = list(tokens(html))
    best = score = 0.0
    start, region = 0, (0, 0)
    for k, (kind, value, part, aside) in enumerate(row):
        if kind == "tag":
            score -= 1.001 - weights.get(("tag", value), 0.9)
        elif not aside:
            score += len(value.split()) * max(weights.get(("part", part), 1.0), 0.01)
        if score <= 0:
            score, start = 0.0, k + 1
        elif score > best:
            best, region = score, (start, k + 1)
    blocks, block = [], []
    for kind, value, _, aside in [*row[slice(*region)], ("tag", "p", "", False)]:
        if kind == "tag" and value in BLOCKS:
            blocks.append(" ".join(unescape("".join(block)).split()))
            block = []
        elif kind == "tag" and value == "br":
            block.append(" ")
        elif kind == "text" and not aside:
            block.append(value)
    return "\n".join(filter(None, blocks))


def main_text(html: Column, weights: dict[tuple[str, str], float]) -> Column:
    """The main text of a page; empty for null and for pages without any."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text_of(page, weights) for page in pages], dtype=object)

    return extract(F.coalesce(html, F.lit("")))


def fitted_weights(pages: DataFrame) -> dict[tuple[str, str], float]:
    """Learn from ``LABELLED_PAGES`` different pages with an article element, chosen by hash.

    Hashes are compared first, so that only the chosen pages reach the driver.
    """
    marked = pages.filter(F.col("html").contains("<article")).select("html", F.xxhash64("html").alias("_hash"))
    chosen = marked.select("_hash").distinct().orderBy("_hash").limit(LABELLED_PAGES)
    rows = marked.join(chosen, "_hash", "left_semi").groupBy("_hash").agg(F.min("html").alias("html"))
    return learn_weights([row["html"] for row in rows.collect()])


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, root, "pages")
    return pages.select("page_id", "url", main_text(F.col("html"), fitted_weights(pages)).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
