"""Archive links in fetched index pages.

Pages are parsed where they are stored, in Arrow batches, with the
standard library's HTML parser: tag and attribute names are
case-insensitive, quotes are optional, character references are decoded,
and comments and script or style content hold no elements. Relative links
are resolved by the standard rules for relative references. Everything
else (filters, counts, comparison with stored objects) is plain Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.entities import html5
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitalstats.executors import ensure_on_executors

LINK_SCHEMA = "page_id bigint, url string, link_index int, href string"


class _AnchorParser(HTMLParser):
    """Collects the href of every ``a`` element in document order."""

    # The content of these elements is text, whatever it looks like.
    CDATA_CONTENT_ELEMENTS = ("script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp")

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def parse_html_declaration(self, i):
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def parse_comment(self, i, report=True):
        """End of the comment at ``i``; '<!-->' is a whole one, and an open one reaches to the end of the page."""
        end = _COMMENT.match(self.rawdata, i)
        return end.end() if end else len(self.rawdata)

    def handle_starttag(self, tag, attrs):
        if tag != "a" or "href" not in dict(attrs):
            return
        # Read again from the tag itself: the parser decodes references by the rules for text.
        source = self.get_starttag_text()
        for m in _ATTRIBUTE.finditer(source, 2):
            if m[1].lower() == "href":
                value = next((v for v in m.groups()[1:] if v is not None), "")
                self.hrefs.append(_REFERENCE.sub(_decoded, value))
                return


_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"'][^\s>]*)))?""")
_COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>)", re.DOTALL)
_REFERENCE = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]+;?)(=?)")


def _decoded(m: re.Match) -> str:
    """A character reference in an attribute value. A name counts only if all of it is known
    and, without its semicolon, no '=' follows, as in ``?a=1&copy=2``."""
    name, equals = m.groups()
    if not name.startswith("#") and (name not in html5 or equals and not name.endswith(";")):
        return m[0]
    return unescape(f"&{name}") + equals


def anchor_hrefs(html: str) -> list[str]:
    """Hrefs of the anchors of one page; an anchor without href gives nothing."""
    parser = _AnchorParser()
    parser.feed(html)
    parser.close()
    return parser.hrefs


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()),
                        ("link_index", pa.int32()), ("href", pa.string())])
    for batch in batches:
        ids = batch.column("page_id").to_pylist()
        urls = batch.column("url").to_pylist()
        pages = batch.column("html")
        out = {"page_id": [], "url": [], "link_index": [], "href": []}
        for i in range(batch.num_rows):
            html = pages[i].as_py()
            hrefs = anchor_hrefs(html) if html is not None else []
            out["page_id"].extend([ids[i]] * len(hrefs))
            out["url"].extend([urls[i]] * len(hrefs))
            out["link_index"].extend(range(len(hrefs)))
            out["href"].extend(hrefs)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def page_links(pages: DataFrame) -> DataFrame:
    """One row per anchor with an href of every page: page_id, url, link_index, href."""
    ensure_on_executors(pages.sparkSession)
    return pages.select("page_id", "url", "html").mapInArrow(_link_batches, LINK_SCHEMA)


def extract_links(pages: DataFrame) -> DataFrame:
    """page_id, link_index (from 0 within the page) and decoded href of every anchor."""
    return page_links(pages).select("page_id", "link_index", "href")


def _path_from(base: str, path: str) -> str:
    """``path`` as seen from the path ``base``, without '.' and '..'; empty segments stay."""
    parts = (path if path.startswith("/") else f"{base[:base.rfind('/')]}/{path}").split("/")[1:]
    segments: list[str] = []
    for part in parts:
        if part == "..":
            segments[-1:] = []
        elif part != ".":
            segments.append(part)
    return "/" + "/".join(segments + [""] * (parts[-1] in (".", "..")))


def absolute_url(base: str | None, href: str | None) -> str | None:
    """``href`` resolved against ``base``, with a bare '?' or '#' at its end kept; None if it is no address."""
    if base is None or href is None:
        return None
    try:
        url = urljoin(base, href)
        whole, link, page = urlsplit(url), urlsplit(href), urlsplit(base)
        if page.netloc and link.path and not link.scheme and not link.netloc:
            url = whole._replace(path=_path_from(page.path, link.path)).geturl()
    except ValueError:
        return None
    end = re.search(r"[?#]*$", href.strip())[0]
    return url if url.endswith(end) else url.rstrip("?#") + end


@F.pandas_udf(StringType())
def resolve_url(base: pd.Series, href: pd.Series) -> pd.Series:
    """``href`` resolved against ``base``; query and fragment kept, nothing re-encoded."""
    return pd.Series([absolute_url(b, h) for b, h in zip(base, href)], dtype=object)


@F.pandas_udf(StringType())
def url_file_name(url: pd.Series) -> pd.Series:
    """Last '/'-separated segment of a URL's path, without query or fragment."""
    return pd.Series([None if u is None else urlsplit(u).path.split("/")[-1] for u in url],
                     dtype=object)


def archive_manifest(pages: DataFrame, contains: str = ".zip", prefix: str = "raw/") -> DataFrame:
    """Links whose href contains ``contains`` (case-sensitive), with the absolute
    address to fetch and the object name to store it under. Repeats are kept."""
    links = page_links(pages).where(F.col("href").contains(contains))
    resolved = links.withColumn("file_url", resolve_url("url", "href"))
    return resolved.select("page_id", "link_index", "href", "file_url",
                           F.concat(F.lit(prefix), url_file_name("file_url")).alias("object_name"))


def download_gaps(manifest: DataFrame, objects: DataFrame, prefix: str = "raw/") -> DataFrame:
    """Per linked object name, how many links name it and how many stored objects match.

    A stored object matches when its path after the last '/' equals the
    object name after ``prefix``. Both sides are counted per name before
    they meet, so the join is between two small aggregated tables.
    """
    links = manifest.groupBy("object_name").agg(F.count(F.lit(1)).alias("links"))
    stored = (objects.select(F.concat(F.lit(prefix), F.substring_index("path", "/", -1))
                             .alias("object_name"))
              .groupBy("object_name").agg(F.count(F.lit(1)).alias("stored")))
    joined = links.join(stored, "object_name", "left")
    return joined.select("object_name", "links",
                         F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"))
