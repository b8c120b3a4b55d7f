"""The main text of web pages, by a linear-chain conditional random field over leaf blocks.

Each block is main text or not.  The model weighs the elements that enclose a
block, the words of their classes and ids, the block's own text, and what the
block before was; the best labelling of a whole page is found by Viterbi
decoding.  A linear chain is a semi-Markov field whose segments all have
length one, so ``segments`` does the fitting and decoding.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.html_blocks import Block, leaf_blocks
from marketlens.llm.segments import Candidate, SegmentModel, fit_segments

MAIN = "main"


def _features(block: Block) -> list[str]:
    length = int(np.log2(len(block.text)))
    ends = block.text[-1] in ".!?\"'”»"
    return ["block", *sorted(block.element.marks), f"own:{block.element.block}", f"linked:{round(block.linked, 1)}",
            f"length:{min(length, 9)}", f"ends:{ends}:{length > 5}", f"rights:{block.text[0] == '©'}"]


def _chain(blocks: Sequence[Block]) -> list[Candidate]:
    # With two labels, the score of one of them is enough to tell them apart.
    return [Candidate(i, i + 1, _features(b), ["other"]) for i, b in enumerate(blocks)]


def fit_main_text(pages: Sequence[tuple[str, str]]) -> SegmentModel:
    """A model learned from pages with their main text, one line for each block."""
    examples = []
    for page, text in pages:
        if blocks := leaf_blocks(page):
            lines = set(text.split("\n"))
            examples.append((len(blocks), _chain(blocks),
                             [(i, i + 1, MAIN) for i, b in enumerate(blocks) if b.text in lines]))
    return fit_segments(examples, [MAIN])


def main_text(page: str, model: SegmentModel) -> str:
    """The main blocks of a page, one to a line."""
    blocks = leaf_blocks(page)
    return "\n".join(blocks[i].text for i, _, _ in model.decode(len(blocks), _chain(blocks)))


def sample_pages(n: int = 240, seed: int = 11) -> list[tuple[str, str]]:
    """Labelled pages made up from rules: usual layouts filled with invented words."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choice(["ka", "lo", "mi", "ren", "tu", "vas", "é"]) for _ in range(rng.randint(1, 4)))
                        for _ in range(rng.randint(low, high)))

    def links() -> str:
        return "<ul>" + "".join(f"<li><a href='/x'>{words(1, 3)}</a></li>" for _ in range(rng.randint(2, 7))) + "</ul>"

    def line() -> str:
        return f"<p>{words(2, 40)}{rng.choice(['.', '.', '!', ''])}</p>"

    # Layout parts that are no main text: tag, names, content.
    others = [
        ("nav", ["", "menu", "navbar"], links), ("div", ["menu", "navigation", "breadcrumbs", "top-menu"], links),
        ("header", ["", "site-header", "masthead"], line), ("div", ["header", "page-header"], line),
        ("footer", ["", "site-footer"], lambda: f"&copy; {words(1, 12)}."), ("div", ["footer", "copyright"], line),
        ("aside", ["", "sidebar"], lambda: line() + links()), ("div", ["sidebar", "side-bar", "widget"], line),
        ("div", ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner"], lambda: words(3, 25) + "."),
        ("div", ["notice", "cookie-notice", "cookie consent", "alert", "popup", "site-notice"], line),
        ("form", ["", "newsletter", "search"], lambda: f"<label>{words(1, 4)}</label><button>{words(1, 2)}</button>"),
        ("div", ["comments", "comment-list", "reader-comments", "comment", "responses"], lambda: line() + line()),
        ("section", ["comments", "comment", "discussion"], lambda: f"<h2>{words(1, 3)}</h2>" + line() + line()),
        ("ol", ["comments", "commentlist"], lambda: f"<li>{line()}</li><li>{line()}</li>"),
        ("div", ["comments", "responses"], lambda: f"<article class='comment'><header>{words(1, 3)}</header>{line()}</article>"),
        ("div", ["related", "share", "social", "subscribe", "recommended"], links),
    ]
    # An article's own header is main text.
    inner = [(tag, names, content) for tag, names, content in others if "header" not in (tag, *names)]
    holders = [("article", ""), ("article", ""), ("main", ""), ("main", ""), ("div", "content"), ("div", "article-body"),
               ("div", "post"), ("div", "entry-content"), ("section", "story"), ("div", "main-text"), ("", ""), ("", "")]

    def other(parts: Sequence[tuple] = others) -> str:
        tag, names, content = rng.choice(parts)
        name = rng.choice(names)
        return f"<{tag}{rng.choice([' class', ' id']) + f'="{name}"' if name else ''}>{content()}</{tag}>"

    def title(text: str, main: list[str]) -> str:
        """A heading, often with a line on the author, at times in a header of its own."""
        main.append(text)
        heading = f"<h1>{text}</h1>"
        if rng.random() < 0.5:
            author, date = words(1, 3), rng.choice(["", f" {rng.randint(1, 28)} {words(1, 1)} 2021"])
            main.append(f"{author}{date}")
            name = rng.choice(["", "", " class='byline'", " class='author'", " class='meta'", " class='entry-meta'"])
            heading += f"<{(tag := rng.choice(['p', 'p', 'div', 'address']))}{name}>" \
                       f"{rng.choice([author, f'<a href=/x>{author}</a>'])}{date}</{tag}>"
        if rng.random() < 0.5:
            tag, name = rng.choice([("header", ""), ("header", ""), ("header", "entry-header"), ("header", "article-header"),
                                    ("div", "entry-header"), ("div", "post-header")])
            heading = f"<{tag} class='{name}'>{heading}</{tag}>"
        return heading

    pages = []
    for _ in range(n):
        main: list[str] = []
        tag, name = rng.choice(holders)
        body = title(words(1, 12), main) if tag and rng.random() < 0.8 else ""
        for _ in range(rng.randint(1, 8)):
            text = words(1, 60) + rng.choice([".", ".", "", "!"])
            part = rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "td", "pre", "div"])
            main.append(text)
            body += f"<{part}>{f'<a href=/x>{text}</a>' if rng.random() < 0.1 else text}</{part}>"
            body += other(inner) if rng.random() < 0.12 else ""
        if rng.random() < 0.2:
            body = f"<div class='{rng.choice(['wrap', 'inner', 'row'])}'>{body}</div>"
        before, after = ("".join(other() for _ in range(rng.randint(0, 4))) for _ in range(2))
        held = f"<{tag} class='{name}'>{body}</{tag}>" if tag else body
        pages.append((f"<html><body>{before}{held}{after}</body></html>", "\n".join(main)))
    return pages


@lru_cache(maxsize=1)
def default_model() -> SegmentModel:
    return fit_main_text(sample_pages())


def extracted_text(spark: SparkSession, pages: Column, model: SegmentModel | None = None) -> Column:
    """The main text of a column of HTML pages; empty for a NULL page or one without main text."""
    shared = spark.sparkContext.broadcast(model or default_model())

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(p or "", shared.value) for p in batch], dtype=object)

    return extract(pages)
