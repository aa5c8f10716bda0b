"""Main text of web pages by differencing neighbouring pages of a host.

Different pages of a host are ordered by URL path and each is compared with
the next and previous few.  Their text lines are aligned by longest common
subsequence, and the lines that a page shares with its neighbours (menus,
notices, bylines) are deleted from it; all others stay.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from labourlens.llm.common import written

# A comment, a tag with its attributes (values quoted or not), or a declaration; what the page's end cuts off counts too.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)(?:>|\Z)|<[!?][^>]*>""", re.S)
# HTML elements whose content is not text of the page.
HIDDEN = frozenset("head iframe noscript object script select style svg template textarea title".split())
RAW = re.compile(r"</(?:script|style|textarea|title)\s*>", re.I)
# HTML elements that can stand in the head; any other start tag or text ends it.
HEAD = frozenset("base head html link meta noscript script style template title".split())
# HTML elements that hold the main text.
MAIN = frozenset("article main".split())
# HTML sections that by definition stand beside the main text.
BESIDE = frozenset("aside dialog footer menu nav".split())
# Class names, ids and roles of what stands beside an article and may differ on every page.
SIDE_NAMES = frozenset(("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                        "footer menu nav navbar navigation newsletter notice popup promo related share sidebar social "
                        "sponsor sponsored subscribe toolbar widget").split())
# Words in class names and ids of reader comments, and words beside them that tell of something else.
COMMENT_WORDS = frozenset("comment comments commentlist disqus replies".split())
COMMENT_SETTINGS = frozenset("allow closed count enabled has no off on open with without".split())
# HTML elements that start a line of their own.
BLOCKS = frozenset(("address article aside blockquote body caption center dd details dialog div dl dt fieldset "
                    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section "
                    "summary table tbody td tfoot th thead tr ul").split())
# HTML elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CONTAINERS = frozenset("article aside details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Bytes of pages that one task compares.
RANGE_BYTES = 8 << 20


@dataclass
class Region:
    """An open container: what its tag and names say of it, whether it holds an article, and its length."""

    tag: str
    main: bool = False
    beside: bool = False
    comments: bool = False
    named: bool = False
    named_in_part: bool = False
    holds_main: bool = False
    size: int = 0

    def stands_beside(self, has_main: bool, page_size: int) -> bool:
        """Whether its text is not the page's main text.

        Without an ``article`` or ``main``, a form, header or named container with over
        half of the page's text wraps the main text instead of standing beside it.
        """
        if self.holds_main or self.main:
            return False
        if self.beside or self.comments or has_main and self.named_in_part:
            return True
        return self.named and (has_main or 2 * self.size <= page_size)


@dataclass
class Line:
    """A line of visible text, whether it stands beside the main text by its markup, and what shared lines prove of it."""

    text: str
    beside: bool
    place: int


# Where a line stands: in an article, beside one, or on a page without one.
INSIDE, OUTSIDE, UNKNOWN = range(3)


def is_for_comments(names: set[str]) -> bool:
    """Whether one of a container's names is that of reader comments, such as ``comment-list``."""
    words = (set(re.split(r"[-_]+", name)) for name in names)
    return any(not x.isdisjoint(COMMENT_WORDS) and x.isdisjoint(COMMENT_SETTINGS) for x in words)


def opened(tag: str, attributes: str, around: list[Region]) -> Region:
    """The region that a start tag opens inside the regions ``around`` it."""
    names = {n.lower() for m in NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").split()}
    inside = any(x.main for x in around)
    comments = is_for_comments(names)
    main = tag in MAIN and not comments and not any(x.comments for x in around)
    heads_page = tag == "header" and not any(x.main or x.tag in ("article", "section") for x in around)
    return Region(tag, main, tag in BESIDE, comments, tag == "form" or heads_page or bool(names) and names <= SIDE_NAMES,
                  not inside and not names.isdisjoint(SIDE_NAMES))


def page_lines(html: str) -> list[Line]:
    """The text lines of a page in order, white space collapsed and character references decoded.

    Comments, scripts, styles and the head are left out.  Unclosed and stray
    tags are tolerated: a region ends where its own or an outer tag ends, and
    the head at the first thing that can't stand in it.

    A region that holds an ``article`` or ``main`` is never beside the text.
    Reader comments are, also as ``article`` elements and inside the article,
    and so are forms, the page's own ``header`` and containers that have side
    names alone.  Side names among others count only outside the article, on
    pages that have one.
    """
    found: list[tuple[str, list[Region]]] = []
    held: list[str] = []
    open_regions: list[Region] = []
    hidden: list[str] = []
    has_main = False

    def end_line() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            found.append((text, open_regions.copy()))
            for region in open_regions:
                region.size += len(text)

    at = 0
    while at < len(html):
        token = TOKEN.search(html, at)
        if hidden == ["head"] and html[at:token.start() if token else len(html)].strip():
            hidden.clear()
        if not hidden:
            held.append(html[at:token.start() if token else len(html)])
        if not token:
            break
        at = token.end()
        closing, tag, attributes = token[1], (token[2] or "").lower(), token[3] or ""
        if not tag:
            continue
        if hidden == ["head"] and not closing and tag not in HEAD:
            hidden.clear()
        if tag in HIDDEN:
            if closing:
                if tag in hidden:
                    del hidden[hidden.index(tag):]
            elif not attributes.endswith("/"):
                if tag in ("script", "style", "textarea", "title"):
                    end = RAW.search(html, at)
                    at = end.end() if end else len(html)
                else:
                    hidden.append(tag)
            continue
        if hidden and tag == "body":
            hidden.clear()
        if hidden:
            continue
        if tag == "br":
            held.append(" ")
        if tag in BLOCKS:
            end_line()
        if tag in CONTAINERS:
            if closing:
                inner = next((i for i in range(len(open_regions) - 1, -1, -1) if open_regions[i].tag == tag), None)
                if inner is not None:
                    del open_regions[inner:]
            elif not attributes.endswith("/"):
                region = opened(tag, attributes, open_regions)
                if region.main:
                    for outer in open_regions:
                        outer.holds_main = True
                open_regions.append(region)
                has_main = has_main or region.main
    end_line()
    size = sum(len(text) for text, _ in found)
    return [Line(text, any(x.stands_beside(has_main, size) for x in regions),
                 UNKNOWN if not has_main else INSIDE if any(x.main for x in regions) else OUTSIDE) for text, regions in found]


def common_lines(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the lines of ``a`` and ``b`` in a longest common subsequence.

    Equal ends are taken at once and lines without a partner left out; the
    rest is a table of lengths, halved by recursion where it would be large.
    """
    in_a, in_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[len(a) - short + head:][::-1] != b[len(b) - short + head:][::-1])
    tail = int(differ[0]) if len(differ) else short - head
    in_a[:head] = in_b[:head] = True
    in_a[len(a) - tail:] = in_b[len(b) - tail:] = True
    left = head + np.flatnonzero(np.isin(a[head:len(a) - tail], b[head:len(b) - tail]))
    right = head + np.flatnonzero(np.isin(b[head:len(b) - tail], a[head:len(a) - tail]))
    x, y = a[left], b[right]
    if not len(x):
        return in_a, in_b

    def lengths(rows: np.ndarray, columns: np.ndarray) -> Iterator[np.ndarray]:
        last = np.zeros(len(columns) + 1, np.int32)
        yield last
        for row in rows:
            last = np.maximum.accumulate(np.maximum(last, np.concatenate([[0], (last[:-1] + 1) * (columns == row)])))
            yield last

    if len(x) * len(y) > 4_000_000 and len(x) > 1:
        middle = len(x) // 2
        for forward in lengths(x[:middle], y):
            pass
        for backward in lengths(x[middle:][::-1], y[::-1]):
            pass
        cut = int(np.argmax(forward + backward[::-1]))
        for rows, columns in ((slice(0, middle), slice(0, cut)), (slice(middle, None), slice(cut, None))):
            marks = common_lines(x[rows], y[columns])
            in_a[left[rows]], in_b[right[columns]] = marks
        return in_a, in_b
    table = list(lengths(x, y))
    i, j = len(x), len(y)
    while i and j:
        if table[i][j] == table[i - 1][j]:
            i -= 1
        elif table[i][j] == table[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            in_a[left[i]] = in_b[right[j]] = True
    return in_a, in_b


def line_hash(text: str) -> int:
    return xxh64_intdigest(text) >> 1


def site_lines(pages: DataFrame) -> DataFrame:
    """Lines that at least half of a host's pages have, and three of them: ``host``, ``site_lines`` (hashes).

    ``pages`` has ``host`` and ``html``.  A host has at most twice as many such lines as a page has on average.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[host, None] += 1
                seen.update((host, x) for x in {line_hash(x.text) for x in page_lines(html or "") if not x.beside})
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.int64()),
                                              pa.array(seen.values(), pa.int64())], ["host", "line", "pages"])

    counted = written(pages.select("host", "html").mapInArrow(count, "host string, line long, pages long")
                      .groupBy("host", "line").agg(F.sum("pages").alias("pages")).where("line IS NULL OR pages >= 3"), "page-lines")
    totals = counted.where("line IS NULL").select(F.col("host").alias("counted_host"), F.col("pages").alias("total"))
    return counted.where("line IS NOT NULL").join(totals, F.col("host") == F.col("counted_host")).where("2 * pages >= total") \
        .groupBy("host").agg(F.collect_list("line").alias("site_lines"))


class Page:
    """The lines of a page, how many of its neighbours share them, and the rows (id, url) that have these lines."""

    def __init__(self, host: str, lines: list[str], places: bytes, site: set[int]) -> None:
        self.host, self.lines, self.rows = host, lines, []
        self.places = np.frombuffer(places, np.uint8)
        self.hashes = np.array([line_hash(x) for x in lines], np.int64)
        self.distinct = set(self.hashes.tolist())
        self.of_site = np.array([x in site for x in self.hashes.tolist()], bool)
        # Length of each line, or 0 for those of the whole site.
        self.sizes = np.where(self.of_site, 0, np.array([len(x) for x in lines], np.int64))
        self.sharing = np.zeros(len(lines), np.int64)
        self.met = 0

    def compare(self, other: Page) -> None:
        """Count the lines that both pages share, unless they are versions of one article."""
        if not self.distinct.isdisjoint(other.distinct):
            ours, theirs = common_lines(self.hashes, other.hashes)
            if 2 * self.sizes[ours].sum() >= max(self.sizes.sum(), other.sizes.sum()) > 0:
                return
            self.sharing += ours
            other.sharing += theirs
        self.met += 1
        other.met += 1

    def text(self) -> str:
        """The lines that too few neighbours share to belong to the site.

        Beside an article, one neighbour is enough.  Articles may quote each other: on a page
        without an ``article`` it takes three, or all if it met fewer, and inside an ``article``
        three quarters of them, eight at least.  A page that met only versions of itself loses the lines of the whole site, unless it has no others.
        """
        if not self.met:
            gone = self.of_site & (self.places != INSIDE) & ~self.of_site.all()
        else:
            gone = self.sharing >= np.array([max(8, -(-3 * self.met // 4)), 1, min(3, self.met)])[self.places]
        return "\n".join(x for x, drop in zip(self.lines, gone.tolist()) if not drop)


class Ranges:
    """Ranges of pages in the order of their places, each with the pages that its first and last ones are compared with.

    ``edges`` has the first and last ``neighbours`` places of every range, in order.
    """

    def __init__(self, edges: list[tuple[list[str], list[str]]], neighbours: int) -> None:
        self.starts = [first[0] for first, _ in edges]
        self.lowest, self.highest = [], []
        before: list[str] = []
        for first, last in edges:
            self.lowest.append((before or first)[0])
            before = (before + last)[-neighbours:]
        after: list[str] = []
        for first, last in reversed(edges):
            self.highest.append((after or last)[-1])
            after = (first + after)[:neighbours]
        self.highest.reverse()

    def own(self, place: str) -> int:
        """The range that a page belongs to."""
        return max(bisect_right(self.starts, place) - 1, 0)

    def reading(self, first: str, last: str) -> range:
        """All ranges that need pages from ``first`` to ``last``."""
        return range(bisect_left(self.highest, first), bisect_right(self.lowest, last))


def page_ranges(places: DataFrame, number: int, neighbours: int) -> Ranges:
    """Cut the pages into about ``number`` ranges of equal length; only ``place`` is read and sorted."""
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: list[str] = []
        last: list[str] = []
        for batch in batches:
            found = batch.column(0)
            if len(first) < neighbours:
                first += found.slice(0, neighbours - len(first)).to_pylist()
            last = (last + found.slice(max(len(found) - neighbours, 0)).to_pylist())[-neighbours:]
        if first:
            yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([last])], ["first", "last"])

    edges = places.repartitionByRange(number, "place").sortWithinPartitions("place") \
        .mapInArrow(ends, "first array<string>, last array<string>").collect()
    return Ranges(sorted((row["first"], row["last"]) for row in edges), neighbours)


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              neighbours: int = 8) -> DataFrame:
    """Main text of every page: ``id``, ``url`` and ``text``, lines joined by a line feed.

    A line goes where the alignment finds it on enough of the ``neighbours``
    next and previous pages of the host by path (``Page.text``).  Copies
    close to each other count as one page, so they don't hide the pages around them.
    Two pages with half of their text in common, not counting lines that most
    pages of the host have, are versions of one article, which says nothing
    about its surroundings, and aren't compared.
    What the markup itself sets beside the main text goes as well
    (``page_lines``), since reader comments, say, differ on every page.  All
    other containers are left to the alignment.

    A host of any size spreads over several tasks; each also reads the pages
    next to its own, so every page meets all its neighbours.
    A null html is empty and has an empty text; null URLs form one host;
    null and repeated ids return one row each.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[^:/?#]+://([^/?#]*)", 1)), F.lit(""))
    path = F.coalesce(F.regexp_extract(url_col, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"),
                        F.concat_ws("\x01", host, path, url_col, F.col(id_col).cast("string")).alias("place"))
    size = rows.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    ranges = page_ranges(rows.select("place"), 1 + size // RANGE_BYTES, neighbours)

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [[x for x in page_lines(html or "") if not x.beside] for html in batch.column(2).to_pylist()]
            took, parts, owned = [], [], []
            for i, place in enumerate(batch.column(4).to_pylist()):
                own = ranges.own(place)
                for part in {own, *ranges.reading(place, place)}:
                    took.append(i)
                    parts.append(part)
                    owned.append(part == own)
            kept = [batch.column(i).take(pa.array(took, pa.int64())) for i in (0, 1, 3, 4)]
            yield pa.RecordBatch.from_arrays([
                *kept, pa.array(["\n".join(x.text for x in pages[i]) for i in took], pa.string()),
                pa.array([bytes(x.place for x in pages[i]) for i in took], pa.binary()), pa.array(parts, pa.int32()),
                pa.array(owned, pa.bool_())], ["id", "url", "host", "place", "text", "places", "part", "owned"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(site, f"{site}\x01", part, lines) for site, lines in zip(*(x.to_pylist() for x in batch.columns))
                    for part in ranges.reading(f"{site}\x01", f"{site}\x02")]
            yield pa.RecordBatch.from_pylist([dict(zip(("host", "place", "part", "site_lines"), row)) for row in rows], pa.schema(
                [("host", pa.string()), ("place", pa.string()), ("part", pa.int32()), ("site_lines", pa.list_(pa.int64()))]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: deque[Page] = deque()
        done: list[Page] = []
        usual: dict[str, set[int]] = {}
        kinds: list[pa.DataType] = []

        def finished() -> pa.RecordBatch:
            kept = [(*row, text) for page in done for text in [page.text()] for row in page.rows]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in kept], kind) for i, kind in enumerate(kinds)], ["id", "url", "text"])

        for batch in batches:
            kinds = [batch.schema.field(0).type, batch.schema.field(1).type, pa.string()]
            for key, url, site, text, places, owned, lines in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4, 5, 7, 8))):
                if lines is not None:
                    usual = {site: set(lines)}
                    continue
                while recent and recent[0].host != site:
                    done.append(recent.popleft())
                own = text.split("\n") if text else []
                page = next((x for x in recent if x.lines == own), None)
                if page is None:
                    if len(recent) >= neighbours:
                        done.append(recent.popleft())
                    page = Page(site, own, places, usual.get(site, set()))
                    for other in recent:
                        page.compare(other)
                    recent.append(page)
                if owned:
                    page.rows.append((key, url))
            yield finished()
        if recent:
            done.extend(recent)
            yield finished()

    fields = [T.StructField("id", pages.schema[id_col].dataType), T.StructField("url", pages.schema[url_col].dataType)]
    text = T.StructField("text", T.StringType())
    outlined = T.StructType([*fields, T.StructField("host", T.StringType()), T.StructField("place", T.StringType()), text,
                             T.StructField("places", T.BinaryType()), T.StructField("part", T.IntegerType()), T.StructField("owned", T.BooleanType())])
    # A host's own lines come before its pages in every range that has some.
    sent = site_lines(rows).mapInArrow(send, "host string, place string, part int, site_lines array<long>")
    return rows.mapInArrow(outline, outlined).unionByName(sent, allowMissingColumns=True) \
        .repartitionById(max(len(ranges.starts), 1), "part").sortWithinPartitions("place", "text") \
        .mapInArrow(compare, T.StructType([*fields, text]))
