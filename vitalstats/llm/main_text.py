"""Main text of web pages: the article without menus, notices, adverts, forms and comments.

A recurrent network labels every text block of a page in the context of all
others (``block_labeller``). It is fitted once per Python process on TRAINING_PAGES pages
made by a rule (``example_page``): the usual parts of a page in many
layouts, tag names and class names. The model is the same for every input.
"""

from __future__ import annotations

import functools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstats.executors import ensure_on_executors
from vitalstats.llm import block_labeller
from vitalstats.llm.page_blocks import blocks

TRAINING_PAGES = 500
# Pages labelled together; bounds the memory of a task.
PAGES_AT_ONCE = 200

# Parts around the main text: the tags and class names they are usually marked with.
PARTS = {
    "menu": (["nav", "div", "ul", "header"], ["nav", "menu", "navbar", "navigation", "breadcrumb", "links", "toc"]),
    "header": (["header", "div"], ["header", "masthead", "banner", "top", "site"]),
    "footer": (["footer", "div"], ["footer", "copyright", "bottom", "legal"]),
    "side": (["aside", "div", "section"], ["sidebar", "related", "widget", "popular", "share", "social", "aside"]),
    "notice": (["div", "section", "dialog"], ["cookie", "notice", "consent", "alert", "newsletter", "popup", "gdpr"]),
    "advert": (["div", "aside", "ins"], ["ad", "ads", "advert", "sponsor", "promo", "advertisement", "sponsored"]),
    "form": (["form", "fieldset"], ["form", "search", "login", "subscribe", "signup"]),
    "comments": (["section", "div", "ol"], ["comments", "comment", "discussion", "replies", "respond", "reply"]),
}
ARTICLE = (["article", "main", "div", "section"], ["content", "article", "post", "entry", "main", "story", "body", "text"])


def example_page(r: random.Random) -> tuple[str, list[bool]]:
    """An invented page and whether each of its blocks is main text."""
    html, labels = [], []
    word = lambda: "".join(r.choices("etaoinshrdlucmfwéüñ", k=r.randint(1, 9)))

    def prose(n: int) -> str:
        # Some texts say one word again and again, which tells nothing about their place.
        words = [word()] * n if r.random() < 0.15 else [word() for _ in range(n)]
        return " ".join(words).capitalize() + r.choice([".", ".", ".", "", "!", " |", "***"])

    def add(block: str, main: bool) -> None:
        html.append(block)
        labels.append(main)

    def part(name: str) -> None:
        tags, names = PARTS[name]
        tag = r.choice(tags)
        # A part whose tag says nothing has a telling class name.
        marked = tag in ("div", "section", "ul", "ol") or r.random() < 0.3
        html.append(f'<{tag} class="{r.choice(names)}">' if marked else f"<{tag}>")
        for _ in range(r.randint(1, 7)):
            if name in ("menu", "side", "footer") and r.random() < 0.7:
                add(f'<li><a href="/{word()}">{prose(r.randint(1, 4))}</a></li>', False)
            else:
                add(r.choice(["<p>{}</p>", "<div>{}</div>"]).format(prose(r.randint(1, 60))), False)
        html.append(f"</{tag}>")

    def some(names: list[str]) -> None:
        for name in names:
            if r.random() < 0.5:
                part(name)

    some(["notice", "header", "menu", "form", "advert"])
    tag = r.choice(ARTICLE[0])
    marked = tag in ("div", "section") or r.random() < 0.3
    html.append(f'<{tag} class="{r.choice(ARTICLE[1])}">' if marked else f"<{tag}>")
    if r.random() < 0.8:
        add(f"<h1>{prose(r.randint(1, 10))}</h1>", True)
    for _ in range(int(r.paretovariate(0.8)) % 60 + 1):
        kind = r.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td", "figcaption"])
        add(f"<{kind}>{prose(int(r.paretovariate(0.5)) % 120 + 1)}</{kind}>", True)
        if r.random() < 0.04:
            part(r.choice(["advert", "side", "form"]))
    html.append(f"</{tag}>")
    some(["side", "comments", "advert", "form", "menu", "footer"])
    return "<html><body>" + "".join(html) + "</body></html>", labels


def example_pages(n: int, seed: int) -> tuple[list, list[np.ndarray]]:
    """``n`` invented pages as blocks, with their labels."""
    r = random.Random(seed)
    made = [example_page(r) for _ in range(n)]
    return [blocks(html) for html, _ in made], [np.array(labels, np.float32) for _, labels in made]


@functools.cache
def model() -> dict[str, np.ndarray]:
    """The fitted network."""
    pages, labels = example_pages(TRAINING_PAGES, seed=1)
    return block_labeller.fit([np.array([block_labeller.vector(b) for b in p]) for p in pages], labels)


def extract(pages: list[str], fitted: dict[str, np.ndarray]) -> list[str]:
    """Main text of each page, one block a line."""
    texts: list[str] = []
    for at in range(0, len(pages), PAGES_AT_ONCE):
        found = [blocks(page) for page in pages[at:at + PAGES_AT_ONCE]]
        for page, main in zip(found, block_labeller.label(fitted, found), strict=True):
            texts.append("\n".join(b.text for b, keep in zip(page, main, strict=True) if keep))
    return texts


def main_text(pages: DataFrame, html: str = "html") -> Column:
    """Column with the main text of column ``html``; empty for a null or empty page or one without an article."""
    ensure_on_executors(pages.sparkSession)
    fitted = model()

    @F.arrow_udf("string")
    def text(values: pa.Array) -> pa.Array:
        return pa.array(extract([v or "" for v in values.to_pylist()], fitted), pa.string())

    return text(F.col(f"`{html}`").cast("string"))
