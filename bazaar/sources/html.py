"""Product-page extraction from crawled HTML, run per partition with ``mapInPandas``.

The standard-library ``HTMLParser`` does the tokenising: script and style bodies
are raw text and comments are separate events, so markup inside them never
counts. Tag and attribute names arrive lower-cased and character references are
decoded. Only the per-page parse runs in Python; canonicalisation, joins and
rankings are Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.session import ship_by_value

ship_by_value(__name__)

PAGE_FIELDS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("n_links", T.IntegerType()),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField("specs", T.ArrayType(T.StringType())),
])


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.sku = None
        self.title = None
        self.price = None
        self.hrefs: list[str] = []
        self.n_links = 0
        self.specs: list[str] = []
        self._in_title = False
        self._title_buf: list[str] = []
        self._price_depth = 0
        self._price_buf: list[str] = []
        self._spec_ul = 0
        self._ul_depth = 0
        self._li: list[str] | None = None
        self._raw = 0

    @staticmethod
    def _classes(attrs) -> set[str]:
        for k, v in attrs:
            if k == "class" and v:
                return set(v.split())
        return set()

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self._raw += 1
            return
        cls = self._classes(attrs)
        if tag == "a":
            href = [v for k, v in attrs if k == "href"]
            if href:
                self.n_links += 1
                if href[0] is not None:
                    self.hrefs.append(href[0])
        elif tag == "h1" and "goods-title" in cls and self.title is None:
            self._in_title = True
            self._title_buf = []
        elif tag == "span" and self._price_depth:
            self._price_depth += 1
        elif tag == "span" and "price" in cls and self.price is None:
            self._price_depth = 1
            self._price_buf = []
        elif tag == "div" and "sku" in cls and self.sku is None:
            self.sku = next((v for k, v in attrs if k == "data-sku"), None)
        elif tag == "ul":
            self._ul_depth += 1
            if "specs" in cls and not self._spec_ul:
                self._spec_ul = self._ul_depth
        elif tag == "li" and self._spec_ul:
            self._close_li()
            self._li = []

    def _close_li(self):
        if self._li is not None:
            self.specs.append("".join(self._li))
            self._li = None

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self._raw = max(0, self._raw - 1)
            return
        if tag == "h1" and self._in_title:
            self._in_title = False
            self.title = "".join(self._title_buf)
        elif tag == "span" and self._price_depth:
            self._price_depth -= 1
            if not self._price_depth:
                self.price = "".join(self._price_buf)
        elif tag == "li" and self._spec_ul:
            self._close_li()
        elif tag == "ul":
            if self._spec_ul and self._ul_depth == self._spec_ul:
                self._close_li()
                self._spec_ul = 0
            self._ul_depth = max(0, self._ul_depth - 1)

    def handle_data(self, data):
        if self._raw:
            return
        if self._in_title:
            self._title_buf.append(data)
        if self._price_depth:
            self._price_buf.append(data)
        if self._li is not None:
            self._li.append(data)

    def close(self):
        super().close()
        if self._in_title:
            self.title = "".join(self._title_buf)
        if self._price_depth:
            self.price = "".join(self._price_buf)
        self._close_li()


def parse_page(html: str | None) -> dict:
    """The fields of a page. One that can't be parsed to its end has none, so it is rejected for its missing title."""
    p = _PageParser()
    if html:
        try:
            p.feed(html)
            p.close()
        except (AssertionError, ValueError):
            p = _PageParser()
    return {"sku": p.sku, "title": p.title, "price_text": p.price, "n_links": p.n_links,
            "hrefs": p.hrefs, "specs": p.specs}


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = [{"page_id": pid, **parse_page(h)} for pid, h in zip(b["page_id"], b["html"])]
        yield pd.DataFrame(rows, columns=PAGE_FIELDS.fieldNames())


def extract_pages(pages: DataFrame) -> DataFrame:
    """Parsed fields of every page: (page_id, sku, title, price_text, n_links, hrefs, specs)."""
    return pages.select("page_id", "html").mapInPandas(_parse_batches, PAGE_FIELDS)


def canonical_url_py(url: str | None) -> str | None:
    """Scheme and host lower-cased, leading 'www.' dropped, no query or fragment."""
    if url is None:
        return None
    s = urlsplit(url.strip())
    host = s.netloc.lower()
    if host.startswith("www."):
        host = host[4:]
    return f"{s.scheme.lower()}://{host}{s.path}"


def canonical_url(c: Column) -> Column:
    """Spark form of ``canonical_url_py`` for absolute http(s) URLs."""
    m = F.regexp_extract(c, r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)", 0)
    scheme = F.lower(F.regexp_extract(c, r"^([A-Za-z][A-Za-z0-9+.\-]*)://", 1))
    host = F.regexp_replace(F.lower(F.regexp_extract(c, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)), r"^www\.", "")
    path = F.regexp_extract(c, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    return F.when(m != "", F.concat(scheme, F.lit("://"), host, path))


def resolve_links(base: str, hrefs: list[str]) -> list[str]:
    """Absolute http(s) links; malformed ones are left out."""
    out = []
    for h in hrefs or []:
        try:
            u = urljoin(base, h.strip())
            if urlsplit(u).scheme.lower() in ("http", "https"):
                out.append(canonical_url_py(u))
        except ValueError:
            continue
    return out


@F.pandas_udf(T.ArrayType(T.StringType()))
def resolve_links_udf(base: pd.Series, hrefs: pd.Series) -> pd.Series:
    """Absolute, canonical http(s) links of a page (relative ones resolved against its URL)."""
    return pd.Series([resolve_links(b, list(h) if h is not None else []) for b, h in zip(base, hrefs)])


PRICE_CHARS = re.compile(r"[^0-9.\-]")


def price_value(c: Column) -> Column:
    """Decimal price from display text: currency signs and thousands separators removed."""
    digits = F.regexp_replace(F.regexp_replace(c, ",", ""), r"[^0-9.\-]", "")
    return F.when(digits.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), digits.try_cast("decimal(12,2)"))
