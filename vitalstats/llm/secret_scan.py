"""Secrets in texts, also below layers of encoding.

Three patterns find assignments of credentials, access keys and hex keys. A
worklist then unwraps every encoded piece of the text - percent escapes,
Unicode escapes, base64, gzip or zlib data - scans what comes out, and goes on
with the pieces inside, until nothing new appears. A layer already seen is not
opened again, so cycles end. A secret found in a layer is reported at the span
of the outermost encoded piece in the original text that holds it.
"""

from __future__ import annotations

import base64
import binascii
import re
import urllib.parse
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstats.executors import ensure_on_executors

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, *(f"encoded_{k}" for k in BASE_KINDS))
SPANS = "array<struct<kind:string,start:long,end:long>>"
# Compressed data may grow to this many characters for each one of its encoded form.
# Real text grows far less; beyond it the data is a decompression bomb and is skipped.
MAX_GROWTH = 1000

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Z0-9+/_.=-]+)""",
                     re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
# Runs of visible characters that hold an escape; looked for from the start of a run only, so once.
_PERCENT = re.compile(r"(?<![!-~])[!-~]*?%[0-9A-Fa-f]{2}[!-~]*")
_ESCAPE = re.compile(r"\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
_ESCAPED = re.compile(r"(?<![!-~])[!-~]*?\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})[!-~]*")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")


# Such lines one below the other, and what may begin encoded data inside a path: compressed data by its first bytes.
_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)+={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
_PACKED_PART = re.compile(r"[/_-](?=H4sI|eAE|eF4|eJw|eNo)")
_UNREADABLE = re.compile(r"[\x00-\x08\x0E-\x1F\uDC80-\uDCFF]")


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Secrets written openly in ``text``."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _readable(data: bytes, limit: int) -> str | None:
    """Text in ``data``, decompressed if need be; None if it holds none."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        opened = zlib.decompressobj(47)
        try:
            out = opened.decompress(data, limit)
            data = b"" if opened.unconsumed_tail else out
        except zlib.error:
            pass  # Plain text can begin with the same byte, an "x".
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return text if text.isprintable() or not re.search(r"[\x00-\x08\x0E-\x1F]", text) else None


def _bytes(piece: str) -> bytes:
    """What base64 text of either alphabet stands for; nothing if it is malformed."""
    piece = piece.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(piece + "=" * (-len(piece) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _opened(piece: str) -> str | None:
    return _readable(_bytes(piece), MAX_GROWTH * len(piece))


def _wrapped(text: str) -> Iterator[tuple[int, int, str]]:
    """Base64 over several lines of one width, of which the last may be shorter."""
    for m in _LINES.finditer(text):
        lines = [x.span() for x in _LINE.finditer(text, *m.span())]
        first = 0
        while first < len(lines):
            width, after = lines[first][1] - lines[first][0], first + 1
            while after < len(lines) and lines[after][1] - lines[after][0] == width:
                after += 1
            shorter = after < len(lines) and lines[after][1] - lines[after][0] < width
            # What follows may be a plain word instead of the last line.
            for end in ([after + 1] if shorter else []) + [after]:
                if width >= 20 and end > first + 1 and (
                        opened := _opened("".join(text[s:e] for s, e in lines[first:end]))):
                    yield lines[first][0], lines[end - 1][1], opened
                    break
            first = after


def _is_packed(head: str) -> bool:
    """Whether base64 text may begin compressed data, told by its first bytes."""
    try:
        zlib.decompressobj(47).decompress(_bytes(head), 1)
    except zlib.error:
        return False
    return True


def _parts(piece: str) -> Iterator[str]:
    """What parts of ``piece`` after a '/', '-' or '_' decode to, as in a path that ends in base64."""
    for m in _PACKED_PART.finditer(piece):
        if _is_packed(piece[m.end():m.end() + 256]) and (opened := _opened(piece[m.end():])):
            yield opened
    starts = [m.end() for m in re.finditer("[/_-]", piece) if len(piece) - m.end() >= 20]
    # Parts that start a multiple of four apart share their bytes: the first one after the last
    # unreadable byte holds all later ones.
    for shift in {s % 4 for s in starts}:
        data = _bytes(piece[shift:])
        decoded = data.decode(errors="surrogateescape")
        bad = max((m.end() for m in _UNREADABLE.finditer(decoded)), default=0)
        clean = len(decoded[:bad].encode(errors="surrogateescape"))
        at = next((b for s in starts if s % 4 == shift and (b := (s - shift) // 4 * 3) >= clean), None)
        if at is not None and (opened := _readable(data[at:], MAX_GROWTH * len(piece))):
            yield opened


def layers(text: str) -> Iterator[tuple[int, int, str]]:
    """Each encoded piece of ``text``: start, end and what it decodes to."""
    if "%" in text:
        for m in _PERCENT.finditer(text):
            yield *m.span(), urllib.parse.unquote(m[0], errors="replace")
    if "\\" in text:
        for m in _ESCAPED.finditer(text):
            yield *m.span(), _ESCAPE.sub(lambda e: chr(int(e[0][2:], 16)), m[0])
    for m in _BASE64.finditer(text):
        if opened := _opened(m[0]):
            yield *m.span(), opened
        else:
            for opened in _parts(m[0]):
                yield *m.span(), opened
    yield from _wrapped(text)


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All secrets of ``text``, by start, then kind as listed."""
    found = set(plain_spans(text))
    seen = set()
    work = list(layers(text))
    while work:
        start, end, layer = work.pop()
        if (key := (start, end, layer)) in seen:
            continue
        seen.add(key)
        found.update((f"encoded_{kind}", start, end) for kind, _, _ in plain_spans(layer))
        work += [(start, end, inner) for _, _, inner in layers(layer)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secret_spans(docs: DataFrame, text: str = "text") -> Column:
    """Column of all secrets (kind, start, end in code points) in column ``text``.

    A null text has none. Repeated rows each get their own spans.
    """
    ensure_on_executors(docs.sparkSession)

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t.as_py() or "")]
                         for t in texts], kind)

    return spans(F.col(f"`{text}`").cast("string"))
