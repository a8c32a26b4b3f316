"""Personal data: e-mail and IP addresses, card and phone numbers, and numbers like them.

Exact rules find the four basic kinds. For everything written less regularly,
generators with high recall propose number spans, which may overlap; boosted
trees score each by its format and the words before it, a threshold
calibrated on held-out rows drops the doubtful ones, and of those that overlap the
choice with the most digits, weighted by score, is redacted. The trees are fitted once per
Python process on TRAINING_ROWS labelled examples made by a rule (``examples``), so
the model is the same for every input.

Work is done text by text in Arrow batches: no shuffle, whole texts, positions
in code points.
"""

from __future__ import annotations

import bisect
import functools
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstats.executors import ensure_on_executors
from vitalstats.llm import boosting

BASE_KINDS = ("email", "ip", "card", "phone")
# Kinds the scored candidates get, by their number of digits.
KINDS = (*BASE_KINDS, "local_phone", "account")
SPANS = "array<struct<kind:string,start:long,end:long>>"

TRAINING_ROWS = 3000
PRECISION = 0.98
CONTEXT = 24

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits matches from its first digit or not at all, so the look-behind
# and the possessive quantifier only keep long runs linear.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Digits and what may join them; every candidate lies in one such run. It starts with
# all of the signs before its first digit, so that long rows of signs are read once.
_RUN = re.compile(r"(?<![+(])[+(]*+[0-9][0-9 ().+-]{5,}[A-Za-z]?")
# A candidate is never a part of digits joined by a point or hyphen.
_FROM, _TO = r"(?<![0-9A-Za-z])(?<![0-9][.-])", r"(?![0-9A-Za-z]|[.-][0-9])"
_NUMBER = re.compile(rf"{_FROM}\(?[0-9](?:[ ().-]{{0,2}}[0-9]){{6,18}}{_TO}")
# Usual formats, looked for at every start of a number, as a longer candidate may hold several numbers.
_FORMATS = [re.compile(rf"{_FROM}(?=({x}){_TO})") for x in (
    r"\+?[0-9]{1,3}[ .-]\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}",
    r"\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}",
    r"0[0-9]{2,4}[ -][0-9]{6,8}",
    r"[0-9]{4}(?:[ -][0-9]{4}){3}",
    r"[0-9]{3}-[0-9]{2}-[0-9]{4}")]
_CONTACT = re.compile(r"tel|phone|call|fax|mobile|cell|contact|whatsapp|sms", re.I | re.A)
_MONEY = re.compile(r"account|acct|card|iban|bank|visa|passport|ssn|tax", re.I | re.A)
_OTHER = re.compile(r"isbn|version|order|page|year|date|total|price|id|[$#€£=/]\s*$", re.I | re.A)


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four basic kinds, by kind as listed, then start."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _HOST.match(text, at)):
            end = m.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups())]
    cards = ((m.span(), _digits(m[0])) for m in _CARD.finditer(text) if m.end() - m.start() >= 16)
    found += [("card", *span) for span, d in cards if 16 <= len(d) <= 19 and _luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def features(text: str, start: int, end: int) -> list[float]:
    """Format of the span and what stands before it."""
    span, before = text[start:end], text[max(0, start - CONTEXT):start]
    digits = _digits(span)
    groups = re.findall(r"[0-9]+", span)
    return [len(digits), len(groups), len(groups[0]), len(groups[-1]), span.count("("), span.count("-"),
            span.count("."), span.count(" "), _luhn(digits), digits[:2] in ("19", "20"), digits[:3] == "978",
            len(set(digits)), bool(_CONTACT.search(before)), bool(_MONEY.search(before)),
            bool(_OTHER.search(before))]


def examples(rows: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Invented labelled spans: phone and account numbers against dates, prices, books and counters."""
    r = random.Random(seed)
    number = lambda n: "".join(r.choices("0123456789", k=n))
    # Each format: the share of it that is personal, the words often before it, the span.
    formats = [
        (1, ["call ", "phone: ", "tel. ", "reach me at ", ""], lambda: f"({number(3)}) {number(3)}-{number(4)}"),
        (1, ["mobile ", "contact ", "fax ", ""], lambda: f"{number(3)}-{number(3)}-{number(4)}"),
        (1, ["call ", "phone ", "whatsapp "], lambda: f"0{number(3)} {number(7)}"),
        (1, ["account ", "acct no ", "bank ", "iban "], lambda: number(16)),
        (0, ["and ", "with ", "the ", ""], lambda: number(16)),
        (1, ["card ", "visa ", ""], lambda: " ".join(number(4) for _ in range(4))),
        (1, ["ssn ", "tax no ", "passport "], lambda: f"{number(3)}-{number(2)}-{number(4)}"),
        (0, ["date ", "on ", "year ", "from "],
         lambda: f"{r.choice(('19', '20'))}{number(2)}-{r.randint(10, 12)}-{r.randint(10, 28)}"),
        (0, ["years ", "in ", ""], lambda: f"{r.choice(('19', '20'))}{number(2)}-20{number(2)}"),
        (0, ["isbn ", "book ", ""], lambda: f"978-{number(1)}-{number(3)}-{number(5)}-{number(1)}"),
        (0, ["order ", "id=", "page ", "#", "total "], lambda: number(r.randint(7, 12))),
        (0, ["version ", "at ", ""], lambda: f"{number(2)}.{number(4)}.{number(2)}"),
        (0, ["price $", "total ", "sum of "], lambda: f"{number(3)} {number(3)} {number(3)}"),
    ]
    x, y = [], []
    for k in range(rows):
        label, words, make = formats[k % len(formats)]
        text = f"the report says {r.choice(words)}"
        span = make()
        x.append(features(text + span, len(text), len(text) + len(span)))
        y.append(label)
    return np.array(x, float), np.array(y, float)


@functools.cache
def model() -> tuple[boosting.Trees, float]:
    """The fitted trees, and the score from which held-out rows are personal."""
    x, y = examples(TRAINING_ROWS)
    # Formats repeat every 13 rows; whole rounds of them alternate between the two parts.
    held = np.arange(len(y)) // 13 % 3 == 0
    trees = boosting.fit(x[~held], y[~held], trees=25)
    return trees, max(0.5, boosting.threshold(boosting.predict(trees, x[held]), y[held], PRECISION))


def candidates(text: str, taken: list[tuple[int, int]]) -> set[tuple[int, int]]:
    """Spans that may be personal numbers, also overlapping ones, outside the spans ``taken``."""
    found, at = set(), 0
    for start, end in [*sorted(taken), (len(text), len(text))]:
        for run in _RUN.finditer(text, at, max(at, start)):
            found.update(m.span() for m in _NUMBER.finditer(text, run.start(), run.end()))
            found.update(m.span(1) for x in _FORMATS for m in x.finditer(text, run.start(), run.end()))
        at = max(at, end)
    return found


def best_apart(spans: list[tuple[int, int, float]]) -> list[tuple[int, int]]:
    """Of spans (start, end, weight), those that do not overlap and weigh most together."""
    spans = sorted(spans, key=lambda x: x[1])
    ends, totals, last = [e for _, e, _ in spans], [0.0], []
    for k, (start, _, weight) in enumerate(spans):
        before = bisect.bisect_right(ends, start, 0, k)
        taken = totals[before] + weight > totals[k]
        last.append(before if taken else None)
        totals.append(totals[before] + weight if taken else totals[k])
    chosen, k = [], len(spans)
    while k:
        if last[k - 1] is None:
            k -= 1
        else:
            chosen.append(spans[k - 1][:2])
            k = last[k - 1]
    return chosen[::-1]


def find_spans(texts: list[str], fitted: tuple[boosting.Trees, float]) -> list[list[tuple[str, int, int]]]:
    """All spans of each text: the basic ones, then the best of the scored ones outside them."""
    found, proposed = [], []
    for k, text in enumerate(texts):
        found.append(spans := base_spans(text))
        proposed += [(k, *span) for span in sorted(candidates(text, [(s, e) for _, s, e in spans]))]
    if proposed:
        scores = boosting.predict(fitted[0], np.array([features(texts[k], s, e) for k, s, e in proposed], float))
        likely = {}
        for (k, s, e), score in zip(proposed, scores, strict=True):
            if score >= fitted[1]:
                likely.setdefault(k, []).append((s, e, score * len(_digits(texts[k][s:e]))))
        for k, spans in likely.items():
            found[k] += [("local_phone" if len(_digits(texts[k][s:e])) < 12 else "account", s, e)
                         for s, e in best_apart(spans)]
    return [sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1])) for spans in found]


def redact_text(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def personal_spans(docs: DataFrame, text: str = "text") -> Column:
    """Column of all spans of personal data (kind, start, end) in column ``text``.

    A null text has none. Repeated rows each get their own spans.
    """
    ensure_on_executors(docs.sparkSession)
    fitted = model()

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        rows = find_spans([t or "" for t in texts.to_pylist()], fitted)
        return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in row] for row in rows], kind)

    return spans(F.col(f"`{text}`").cast("string"))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``[kind]``; null texts stay null."""
    ensure_on_executors(docs.sparkSession)
    fitted = model()

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        rows = find_spans([t or "" for t in values], fitted)
        return pa.array([t and redact_text(t, r) for t, r in zip(values, rows, strict=True)], pa.string())

    return docs.withColumn(text, clean(F.col(f"`{text}`").cast("string")))
