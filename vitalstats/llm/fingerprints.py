"""Document fingerprints: a Merkle tree over sentences, paragraphs and sections.

A paragraph is a line and hashes its sentences. Sections are runs of paragraphs, each ended by a
paragraph whose own hash says so; an edit thus moves no border elsewhere. The
root hashes the sections. Equal roots mean equal texts; where roots differ, only
the branches that differ need a look, down to the paragraphs that were edited.

Likeness compares smaller pieces: sentences, cut further after words whose hash says so.
An edit thus changes only the pieces around it, also in a text without full stops.

All of it is built-in SQL functions on the document's own row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One paragraph in so many ends a section.
SECTION = 8
# One word in so many ends a piece.
PIECE = 4
# A word with the space after it; what has no space for longer, as Chinese text, is taken by characters.
_PART = r"(?s)(?<![^\\x20])[^\\x20]{1,24}(?:\\x20|\\z)|."


def _with(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it as ``name`` in ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _runs(values: str, last: str) -> str:
    """SQL for the hashes of runs of the array ``values``; ``last`` tells of its element v whether it ends a run."""
    ends = f"filter(transform({values}, (v, i) -> if(i + 1 = size({values}) or {last}, i + 1, 0)), i -> i > 0)"
    return _with(ends, "es", f"transform(es, (e, k) -> xxhash64(slice({values}, coalesce(get(es, k - 1), 0) + 1, "
                             "e - coalesce(get(es, k - 1), 0))))")


def merkle_tree(text: str = "text") -> Column:
    """Struct of root (64 hex digits), sections, paragraphs (hashes in text order) and pieces.

    ``text`` is the name of a string column; null counts as empty. ``pieces`` holds
    distinct hashes, for ``likeness``.
    """
    sentences = rf"""transform(split(coalesce(cast(`{text}` as string), ''), '\\n', -1), p ->
                     split(p, '(?<=[.!?])\\x20', -1))"""
    pieces = _with(f"regexp_extract_all(s, '{_PART}', 0)", "ws", _runs("ws", f"pmod(xxhash64(v), {PIECE}) = 0"))
    sections = _runs("ps", f"pmod(v, {SECTION}) = 0")
    root = "sha2(array_join(transform(ss, s -> hex(s)), ' '), 256)"
    tree = _with("transform(texts, p -> xxhash64(transform(p, s -> xxhash64(s))))", "ps", _with(
        sections, "ss", f"struct({root} as root, ss as sections, ps as paragraphs, "
                        f"array_distinct(flatten(transform(flatten(texts), s -> {pieces}))) as pieces)"))
    return F.expr(_with(sentences, "texts", tree))


def likeness(one: Column, other: Column) -> Column:
    """Share of the pieces of two trees that both have: 1 for equal roots, 0 for nothing in common."""
    shared = F.size(F.array_intersect(one["pieces"], other["pieces"]))
    union = F.size(one["pieces"]) + F.size(other["pieces"]) - shared
    return F.when(one["root"] == other["root"], 1.0).otherwise(shared / union)


def changed_paragraphs(one: Column, other: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``one`` that ``other`` lacks; none if the roots are equal."""
    numbered = F.transform(one["paragraphs"], lambda p, i: F.when(~F.array_contains(other["paragraphs"], p), i))
    return F.when(one["root"] == other["root"], F.expr("cast(array() as array<int>)")).otherwise(
        F.filter(numbered, lambda i: i.isNotNull()))
