"""Main text of web pages, without the parts that a site repeats on its pages.

Element subtrees are hashed page by page, and Spark counts on how many different
pages of a host each occurs.  Those on a large share of them belong to the site's template and
are deleted, as are elements that are navigation, adverts, forms and the like by
their tag, role or class; what is left of the article is the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.words import chunks
from vidlake.session import fresh_work_dir

# A subtree is part of a host's template if it is on this share of its different pages, and on
# so many of them; on all pages of a smaller host, of which three at least must be known.
MIN_SHARE = 0.5
MIN_PAGES = 5
FEWEST_PAGES = 3

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEAD_TAGS = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
UNREAD = frozenset("script style noscript template head title svg math iframe object audio video canvas select textarea button".split())
CHROME = frozenset("nav aside footer header form menu dialog".split())
CHROME_ROLES = frozenset("navigation banner contentinfo complementary search form menu menubar dialog alert alertdialog".split())
# Names like "no-sidebar" or "has-comments" say how a page is laid out, not what an element is.
CHROME_NAMES = re.compile(
    r"(?!(?:no|not|with|without|has|have|is|hide|show|single|page)[-_])(?:.*[-_])?(?:ads?|advert(?:s|isements?|ising)?|sponsor(?:ed)?|promo|banner|cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|subscribe|signup"
    r"|side-?bar|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|footer|comments?|comment-list|respond|disqus_thread|replies|share|sharing|social|related|recommended)(?:[-_]\d+)?"
)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html"
    " legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul caption".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A start tag of the first kind ends an open element of the second, unless a third lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


class Element:
    __slots__ = ("tag", "chrome", "article", "parts", "parent", "named", "digest", "size", "titles", "inside", "marked")

    def __init__(self, tag: str, attributes: dict[str, str | None], parent: Element | None):
        role = (attributes.get("role") or "").lower()
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()
        self.tag, self.parent, self.parts = tag, parent, []
        self.chrome = tag != "body" and (tag in CHROME or role in CHROME_ROLES)
        self.article = 2 if tag == "article" or attributes.get("itemprop") == "articleBody" else int(tag == "main" or role == "main")
        self.named = tag != "body" and not self.article and any(map(CHROME_NAMES.fullmatch, names))  # chrome by its class or id
        self.digest = self.size = self.titles = 0  # titles: how much of the text stands in headings
        self.inside = False  # in the page's article
        self.marked = False  # in an article that the page marks as such


class PageParser(HTMLParser):
    """Build a page's tree of elements; tags left open end where HTML's rules end them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", {}, None)
        self.unread: list[str] = []

    def end_head(self):
        """End a head whose end tag is left out, at the first thing that can't stand in one."""
        if self.unread == ["head"]:
            self.unread.clear()

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_TAGS:
            self.end_head()
        if tag in UNREAD:
            self.unread.append(tag)
        elif self.unread or tag == "html":
            return
        elif tag in VOID:
            self.open.parts.append(Element(tag, {}, self.open) if tag == "hr" else " " if tag == "br" else "")
        else:
            if tag in BLOCKS:
                self.end_open({"p"}, BLOCKS - {"p"})
            if tag in ENDS:
                self.end_open(*ENDS[tag])
            child = Element(tag, dict(attrs), self.open)
            self.open.parts.append(child)
            self.open = child

    def handle_startendtag(self, tag, attrs):
        if tag not in UNREAD:
            self.handle_starttag(tag, attrs)

    def end_open(self, tags, limits):
        """End the nearest open element of ``tags``, unless one of ``limits`` lies between."""
        at = self.open
        while at.parent is not None and at.tag not in tags and at.tag not in limits:
            at = at.parent
        if at.tag in tags and at.parent is not None:
            self.open = at.parent

    def handle_endtag(self, tag):
        if self.unread:
            if tag in self.unread:
                del self.unread[self.unread.index(tag) :]
        elif tag not in VOID:
            # An inline end tag doesn't reach past the block that it stands in.
            self.end_open({tag}, () if tag in BLOCKS else BLOCKS)

    def handle_data(self, data):
        if data.strip():
            self.end_head()
        if not self.unread:
            self.open.parts.append(data)


def parse_page(html: str) -> list[Element]:
    """All elements of a page, parents first, with digests and sizes of their subtrees; marks the article's."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    elements = [parser.root]
    for element in elements:
        elements.extend(part for part in element.parts if not isinstance(part, str))
    for element in reversed(elements):
        content = [" ".join(part.split()) if isinstance(part, str) else part for part in element.parts]
        element.size = sum(len(part) if isinstance(part, str) else part.size for part in content)
        element.titles = element.size if element.tag in HEADINGS else sum(part.titles for part in content if not isinstance(part, str))
        shown = "\x00".join(part if isinstance(part, str) else f"\x01{part.digest:x}" for part in content if part != "")
        element.digest = xxhash.xxh64_intdigest(f"{element.tag}\x02{shown}") - (1 << 63)
    buried: set[int] = set()  # elements in chrome
    for element in elements:
        # Whatever its name says, what holds most of a page's text isn't chrome.
        element.chrome |= element.named and 2 * element.size <= parser.root.size
        if element.chrome or id(element.parent) in buried:
            buried.add(id(element))
    best = max((e.article for e in elements if id(e) not in buried), default=0)
    for element in elements:
        if best:
            element.inside = id(element) not in buried and element.article == best or element.parent is not None and element.parent.inside
            element.marked = element.inside
        else:
            element.inside = True
    return elements


def _may_be_template(element: Element, article: int) -> bool:
    """Whether a part of the article may be deleted because other pages have it too; text outside it is left out anyway.

    What makes up most of the article stays, and so do headings of a marked article, which sites reuse.
    """
    if element.marked and element.titles == element.size:
        return False
    return element.inside and element.tag not in ("html", "body") and 0 < 2 * element.size <= article


def _article(elements: list[Element]) -> tuple[int, int]:
    """Size and digest of a page's article."""
    tops = [e for e in elements if e.inside and not (e.parent is not None and e.parent.inside)]
    return sum(e.size for e in tops), sum(e.digest for e in tops) & (1 << 62) - 1


def subtrees(html: str) -> list[int]:
    """The page's identity (its article's digest), then digests of all subtrees that a template may have."""
    elements = parse_page(html)
    size, identity = _article(elements)
    return [identity, *{e.digest for e in elements if e.tag in BLOCKS and _may_be_template(e, size)}]


def main_text(html: str, templates: frozenset[int] | set[int]) -> str:
    """Blocks of the article, without chrome and subtrees of ``templates``, joined by newlines."""
    elements = parse_page(html)
    size, _ = _article(elements)
    blocks, line = [], []

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    ahead: list[Element | str | None] = [elements[0]]
    while ahead:
        part = ahead.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            line.append(part)
        elif not (part.chrome or part.digest in templates and _may_be_template(part, size)):
            if part.tag in BLOCKS:
                end_block()
                ahead.append(None)
            ahead.extend(p for p in reversed(part.parts) if part.inside or not isinstance(p, str))
    end_block()
    return "\n".join(blocks)


def extract_text(spark: SparkSession, pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Return page_id, url, text and n_chars (code points) for every row of ``pages`` (page_id, url, html).

    A subtree is a template's if ``min_pages`` pages of the host with different
    articles have it, or all pages of a smaller host, and they are at least
    ``min_share`` of the host's.  Null and empty pages have an empty text; pages without a url
    share one unnamed host.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), host.alias("host"), F.col("html").cast("string").alias("html"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "html"):
            found = [subtrees(html) if html else [0] for html in chunk.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([chunk.column("host"), pa.array([f[0] for f in found], pa.int64()), pa.array([f[1:] for f in found], pa.list_(pa.int64()))], ["host", "page", "digests"])

    found = rows.where("html != ''").select("host", "html").mapInArrow(find, "host string, page long, digests array<long>")
    # The digest null stands for the page itself, so that its count is that of the host's pages.
    each = found.select("host", "page", F.explode(F.concat("digests", F.array(F.lit(None).cast("long")))).alias("digest"))
    spread = each.distinct().groupBy("host", "digest").agg(F.count("*").alias("pages"))
    counted = fresh_work_dir(spark, "site-subtrees")
    spread.where(F.col("digest").isNull() | (F.col("pages") >= min(min_pages, FEWEST_PAGES))).write.parquet(counted)
    spread = spark.read.schema("host string, digest long, pages long").parquet(counted)
    hosts = spread.where("digest is null").select("host", F.col("pages").alias("all_pages"))
    enough = F.greatest(F.least(F.lit(min_pages), F.greatest("all_pages", F.lit(FEWEST_PAGES))), min_share * F.col("all_pages"))
    common = spread.where("digest is not null").join(hosts, "host").where(F.col("pages") >= enough)
    path = fresh_work_dir(spark, "site-templates")
    common.groupBy("host").agg(F.collect_list("digest").alias("templates")).write.parquet(path)
    # Read from files, the table's size is known: Spark broadcasts it when small and joins by host otherwise.
    templates = spark.read.schema("host string, templates array<long>").parquet(path)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, frozenset[int]] = {}
        for chunk in chunks(batches, "html"):
            texts = []
            for host_, html, digests in zip(*(chunk.column(c) for c in ("host", "html", "templates")), strict=True):
                name = host_.as_py()
                if name not in known:
                    known.clear() if len(known) > 1000 else None
                    known[name] = frozenset(digests.as_py() or ())
                texts.append(main_text(html.as_py() or "", known[name]))
            yield pa.RecordBatch.from_arrays([chunk.column("page_id"), chunk.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    joined = rows.join(templates, "host", "left").select("page_id", "url", "host", "html", "templates")
    return joined.mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
