"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks.  A classifier's log-odds join each block to
the content side or to the boilerplate side, and neighbouring blocks and
blocks under one parent are joined to each other, the more so the more alike
their lengths are, which smooths the result.
The minimum cut separates the two sides at the lowest total cost.

The log-odds start from what is usual on the web: prose is content, links are
not, and some names of elements and classes say what they hold.  Nobody labels
pages, so the classifier teaches itself: the sides that the cut gives to a
sample of pages are the examples from which it learns what else tells the two
apart there, such as a site's own class names.  Those lessons are limited, so
that they settle doubtful blocks but never overrule clear ones.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelclean.llm.labels import draw
from reelclean.llm.page_blocks import HEADINGS, Block, blocks_of
from reelclean.session import checkpoint_root, table_path

TRAINING_PAGES, LESSONS = 2_000, 2
MOST_MARKS, LEAST_EXAMPLES, CAUTION = 400, 20, 5.0
NEIGHBOUR, SIBLING = 0.4, 0.6
LIMIT = 3.0

# Log-odds of content by the looks of a text: for any text, per log of its words, for its share of links, for a
# heading, and for signs that are common in footers.
LOOKS = {"any": 0.5, "words": 0.4, "links": -5.0, "heading": 1.0, "signs": -1.0}
# What an enclosing element adds, by its name or by a word of its class, id or role.
ELEMENT_ODDS = {
    "article": 4.0, "main": 3.0, "nav": -8.0, "menu": -6.0, "aside": -7.0, "footer": -7.0, "header": -2.5,
    "form": -3.5, "button": -8.0, "select": -8.0, "dialog": -7.0, "search": -8.0,
}
WORD_ODDS = {-8.0: (
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer footer gdpr menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promotion related replies reply respond share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget"
), 3.0: "articlebody main post-body entry-content article-body"}
HINTS = {word: odds for odds, words in WORD_ODDS.items() for word in words.split()}
# As a part of a longer name, these may mean anything; they count only where an element holds no prose.
DOUBTFUL = frozenset("consent navigation promotion related reply respond share sharing social".split())
DOUBTFUL_ODDS = -8.0
HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def element_says(name: str, attributes: dict[str, str]) -> tuple[float, bool, tuple[str, ...]]:
    """Usual log-odds of content inside an element, whether its name is doubtful, and its features."""
    odds = ELEMENT_ODDS.get(name, 0.0)
    words = [word for key in ("class", "id", "role", "itemprop") for word in attributes.get(key, "").lower().split()]
    marks = (f"<{name}", *(f".{word}" for word in words[:8]))
    if name in ("html", "body"):
        return odds, False, marks
    parts = {part for word in words if word not in HINTS for part in re.split(r"[-_]+", word)}
    hints = [0.0, *(HINTS[word] for word in {*words, *(parts - DOUBTFUL)} if word in HINTS)]
    if "hidden" in attributes or HIDDEN.search(attributes.get("style", "")):
        hints.append(-8.0)
    return odds + (min(hints) or max(hints)), bool(parts & DOUBTFUL), marks


def looks(block: Block) -> float:
    """Usual log-odds of content by a block's own text."""
    text, words = block.text, block.text.count(" ") + 1
    odds = LOOKS["any"] + LOOKS["words"] * min(float(np.log1p(words)), 5.0) + LOOKS["links"] * min(block.linked / len(text), 1.0)
    odds += LOOKS["heading"] * (block.inside[0].name in HEADINGS) + LOOKS["signs"] * ("©" in text or "|" in text)
    return max(-LIMIT, min(LIMIT, odds))


def marks(block: Block) -> set[str]:
    """Names and words of the elements around a block."""
    return {mark for element in block.inside for mark in element.marks}


@dataclass
class BlockScorer:
    """Log-odds of content: the usual ones, changed by what was learnt within limits."""

    learnt: dict[str, float] = field(default_factory=dict)

    def odds(self, block: Block) -> float:
        lesson = sum(self.learnt.get(mark, 0.0) for mark in marks(block))
        doubted = block.inside[0].doubted
        named = block.inside[0].odds + (DOUBTFUL_ODDS if doubted and not doubted.prose else 0.0)
        return looks(block) + max(-LIMIT, min(LIMIT, lesson)) + named

    def sides(self, blocks: list[Block]) -> list[bool]:
        """Which blocks the minimum cut leaves on the side of the content."""
        lengths = [np.log1p(block.text.count(" ") + 1) for block in blocks]
        links: list[tuple[int, int, float]] = []
        last: dict[int, int] = {}
        for at, block in enumerate(blocks):
            parent = block.inside[1].number if len(block.inside) > 1 else 0
            for before, strength in ((at - 1, NEIGHBOUR), (last.get(parent, -1), SIBLING)):
                if before >= 0:
                    # A menu's entries are alike; a paragraph is no part of the menu before it.
                    links.append((before, at, strength * float(np.exp(-abs(lengths[at] - lengths[before])))))
            last[parent] = at
        return content_side([self.odds(block) for block in blocks], links)

    def main_text(self, html: str | None) -> str:
        """Content blocks of one page, joined by line breaks."""
        blocks = blocks_of(html, element_says)
        return "\n".join(block.text for block, keep in zip(blocks, self.sides(blocks), strict=True) if keep)


def content_side(odds: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut: which nodes stay with the source when every node's odds tie it to one side.

    Flow runs from nodes with positive odds to nodes with negative ones.  Once
    a node finds no way for its remaining flow, neither do the nodes that it
    reaches, so they are settled on the source side and never searched again.
    """
    left = list(odds)
    near: list[dict[int, float]] = [{} for _ in odds]
    for a, b, capacity in links:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    settled = [False] * len(odds)
    for source in range(len(odds)):
        while left[source] > 0 and not settled[source]:
            came, queue, target = {source: source}, deque([source]), -1
            while queue and target < 0:
                node = queue.popleft()
                for other, capacity in near[node].items():
                    if capacity > 1e-9 and other not in came and not settled[other]:
                        came[other] = node
                        if left[other] < 0:
                            target = other
                            break
                        queue.append(other)
            if target < 0:
                for node in came:
                    settled[node] = True
                break
            path = [target]
            while path[-1] != source:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(left[source], -left[target], *(near[a][b] for a, b in steps))
            for a, b in steps:
                near[a][b] -= flow
                near[b][a] += flow
            left[source] -= flow
            left[target] += flow
    return settled


def learn(examples: np.ndarray, content: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Log-odds of content that each mark adds, by Newton steps; both sides weigh the same."""
    change = np.zeros(examples.shape[1])
    weight = times * np.where(content, 0.5 / times[content].sum(), 0.5 / times[~content].sum()) * times.sum()
    for _ in range(20):
        guess = 1 / (1 + np.exp(-examples @ change))
        slope = examples.T @ (weight * (guess - content)) + CAUTION * change
        curve = (examples * (weight * guess * (1 - guess))[:, None]).T @ examples + CAUTION * np.eye(len(change))
        change -= np.linalg.solve(curve, slope)
    return change


def teach(pages: DataFrame) -> BlockScorer:
    """Learn from the sides of the blocks of some pages, given in ``html``; a page shows each kind of block once."""
    scorer = BlockScorer()
    for _ in range(LESSONS):

        def examples(frames: Iterator[pd.DataFrame], scorer=scorer) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows: list[tuple] = []
                for html in frame["html"]:
                    blocks = blocks_of(None if pd.isna(html) else html, element_says)
                    sides = zip(blocks, scorer.sides(blocks), strict=True)
                    rows += {(tuple(sorted(marks(block))), side) for block, side in sides}
                yield pd.DataFrame(rows, columns=["marks", "content"])

        kinds = (
            pages.mapInPandas(examples, "marks array<string>, content boolean")
            .groupBy("marks", "content").agg(F.count("*").alias("times")).checkpoint()
        )
        common = (
            kinds.select(F.explode("marks").alias("mark"), "times").groupBy("mark").agg(F.sum("times").alias("times"))
            .where(F.col("times") >= LEAST_EXAMPLES).orderBy(F.desc("times"), "mark").limit(MOST_MARKS).collect()
        )
        place = {row["mark"]: at for at, row in enumerate(common)}
        # Without rare marks few different examples remain.
        kept = F.array_intersect("marks", F.array(*map(F.lit, place)).cast("array<string>"))
        known = kinds.groupBy(kept.alias("marks"), "content").agg(F.sum("times").alias("times")).toPandas()
        if not place or known["content"].nunique() < 2:
            break
        table = np.zeros((len(known), len(place)))
        for row, found in enumerate(known["marks"]):
            table[row, [place[mark] for mark in found]] = 1.0
        change = learn(table, known["content"].to_numpy(bool), known["times"].to_numpy(float))
        scorer = BlockScorer(dict(zip(place, change.tolist(), strict=True)))
    return scorer


def extract_text(
    pages: DataFrame, id_column: str = "page_id", html_column: str = "html", training_pages: int = TRAINING_PAGES
) -> DataFrame:
    """Main text of every whole page.

    Returns one row per input row: the id column and ``text``, whose blocks
    are joined by line breaks.  It is empty for null or empty pages and for
    pages without content.  The classifier learns from about
    ``training_pages`` pages; if all their text is of one kind, it keeps the
    usual log-odds.  Further input columns are not carried.
    """
    checkpoint_root(pages.sparkSession)
    rows = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html"))
    scorer = teach(draw(rows, training_pages).select("html").checkpoint())

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [scorer.main_text(None if pd.isna(html) else html) for html in frame["html"]]
            yield pd.DataFrame({"id": frame["id"], "text": texts})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(extract, f"id {kind}, text string").withColumnRenamed("id", id_column)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    # A page's address is carried beside the id, so repeated ids keep their own.
    named = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return extract_text(named, "page").select(
        "page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars")
    )
