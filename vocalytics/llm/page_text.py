"""Main text of web pages, by comparing pages with near addresses.

Pages of one host share menus, notices and footers. Pages are ordered by the
path of their address within each host, the lines of every page are aligned with
those of a neighbour by their longest common subsequence, and shared lines are
deleted. What a page itself marks then corrects this: lines in an article or main
element belong to the text even if a neighbour has them too, as headings such as
"Ingredients" do, and navigation, adverts, forms and the like never do, even where no
neighbour has them. So the comparison has the last word on the lines of a page without
article or main element, and on boxes in an article whose class only begins like that
of an advert or a notice: it may as well be a chapter on social history.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Collection
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNSEEN = frozenset("script style noscript template head iframe svg object canvas".split())
_ASIDE = frozenset("nav footer aside form button select textarea dialog menu".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table
    tbody td tfoot th thead title tr ul""".split()
)
#: Words in a class, id or role that mark what surrounds a text.
_AROUND = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|comments?|disqus|cookies?|"
    r"consent|notice|popup|modal|newsletter|subscribe|share|social|related|complementary|contentinfo|search)"
)
#: The last word of a name says what it is: a cookie-notice is a notice, a notice-period need not be one.
_ROLE = re.compile(rf"(?:^|[\s_-]){_AROUND}(?=$|\s)", re.IGNORECASE)
_MAYBE = re.compile(rf"(?:^|[\s_-]){_AROUND}(?=[_-])", re.IGNORECASE)
#: White space in HTML.
_SPACE = re.compile(r"\s+")
#: Open elements whose end tag may be left out before one of these begins.
_CELLS, _ROWS = {"td", "th", "p"}, {"tr", "td", "th", "p"}
_ENDS = {
    "li": {"li", "p"}, "option": {"option"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "td": _CELLS, "th": _CELLS,
    "tr": _ROWS, "thead": _ROWS | {"caption"}, "tbody": _ROWS | {"caption", "thead", "tbody"}, "tfoot": _ROWS | {"thead", "tbody"},
}
TEXT, OPEN, SURROUNDING, DOUBTFUL = 1, 0, -1, 2


class _Lines(HTMLParser):
    """Collects the lines of a page and whether each is marked as text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self._line: list[str] = []
        # Open elements with what is known of the text in them; None hides it.
        self._open: list[tuple[str, int | None]] = [("", OPEN)]

    def _end_line(self) -> None:
        line = _SPACE.sub(" ", "".join(self._line)).strip()
        if line:
            self.lines.append((line, self._open[-1][1] or OPEN))
        self._line = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_line()
        if tag == "br":
            self._line.append(" ")
        if tag in _BLOCKS:
            self._end_open(_ENDS.get(tag, {"p"}))
        if tag not in _VOID:
            self._open.append((tag, self._kind(tag, attrs)))

    def _end_open(self, ended: set[str]) -> None:
        """Ends the innermost blocks that are among ``ended``, with all inline elements in them."""
        for k in range(len(self._open) - 1, 0, -1):
            tag = self._open[k][0]
            if tag in ended:
                del self._open[k:]
            elif tag in _BLOCKS or tag in _ASIDE or tag in _UNSEEN:
                return

    def _kind(self, tag: str, attrs: list[tuple[str, str | None]]) -> int | None:
        around = self._open[-1][1]
        if around is None or tag in _UNSEEN:
            return None
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        named = tag not in ("body", "html", "main")
        page_header = tag == "header" and around not in (TEXT, DOUBTFUL)
        if around == SURROUNDING or tag in _ASIDE or page_header or (named and _ROLE.search(marks)):
            return SURROUNDING
        if around == DOUBTFUL or (around == TEXT and named and _MAYBE.search(marks)):
            return DOUBTFUL
        return TEXT if tag in ("article", "main") else around

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_line()
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] == tag:
                del self._open[k:]
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._line.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """Lines of a page in order: TEXT, SURROUNDING, DOUBTFUL in a text or, unmarked, OPEN."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    return parser.lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of both.

    Lines at both ends that agree are taken off first, and so are those that the
    other page doesn't have. The rest is aligned with one bit per line of ``b``.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    shared = set(range(start)) | set(range(len(a) - end, len(a)))
    only_a, only_b = set(a[start : len(a) - end]), set(b[start : len(b) - end])
    left = [k for k in range(start, len(a) - end) if a[k] in only_b]
    right = [line for line in b[start : len(b) - end] if line in only_a]
    places: dict[str, int] = {}
    for k, line in enumerate(right):
        places[line] = places.get(line, 0) | 1 << k
    # Bit k of row i is zero where the subsequence of the first i lines of a grows
    # by one with line k of b.
    full = (1 << len(right)) - 1
    rows = [full]
    for k in left:
        v = rows[-1]
        u = v & places[a[k]]
        rows.append(((v + u) | (v - u)) & full)
    at = len(right)
    for i in range(len(left), 0, -1):
        # Steps back to the last line of b that counts; it is matched here if it did not count before.
        gains = ~rows[i] & ((1 << at) - 1)
        if not gains:
            break
        last = gains.bit_length() - 1
        before = ~rows[i - 1] & ((1 << (last + 1)) - 1)
        if before.bit_count() < gains.bit_count():
            shared.add(left[i - 1])
            at = last
    return shared


def _shared(lines: list[tuple[str, int]], near: list[tuple[str, int]]) -> set[int]:
    return common_lines([line for line, _ in lines], [line for line, _ in near])


def _main_text(lines: list[tuple[str, int]], shared: Collection[int]) -> str:
    # Marked text makes the rest of the page surroundings.
    marked = any(kind in (TEXT, DOUBTFUL) for _, kind in lines)
    undecided = DOUBTFUL if marked else OPEN
    kept = [line for k, (line, kind) in enumerate(lines) if kind == TEXT or (kind == undecided and k not in shared)]
    return "\n".join(kept)


def _range_finder(addresses: DataFrame, pages_per_range: int) -> tuple[Callable[[pa.Array], pa.Array], int]:
    """A function that gives the range of each address, and the next range too where
    the address is the last or first of its own; and the largest number of ranges."""
    count = addresses.count() // pages_per_range + 2
    ends = addresses.repartitionByRange(count, "address").groupBy(F.spark_partition_id()).agg(F.min("address"), F.max("address"))
    ends = sorted((first, last) for _, first, last in ends.collect())
    firsts = [first for first, _ in ends]

    def find(address: pa.Array) -> pa.Array:
        out = []
        for a in address.to_pylist():
            k = bisect_right(firsts, a) - 1
            first, last = ends[k]
            out.append([k] + [k - 1] * (a == first and k > 0) + [k + 1] * (a == last and k + 1 < len(ends)))
        return pa.array(out, pa.list_(pa.int32()))

    return find, count


def main_text(pages: DataFrame, pages_per_range: int = 2_000) -> DataFrame:
    """The main text of each page: its blocks in order, one per line.

    Returns a row per row of ``pages``: ``page_id``, ``url``, ``text``, ``n_chars``
    (code points) and ``n_shared``, the lines that the page has in common with its
    neighbour. White space in a block, ``br`` included, becomes one
    space. A null or empty page has an empty text. A page with a null address, or
    the only one of its host, is judged by its own marks alone, and so is one whose
    neighbour is a copy of it. Repeated rows each get their text. Other columns are
    ignored.

    Hosts of any size are spread over ranges of about ``pages_per_range`` addresses.
    Pages at the end of a range are in the next one too, so each meets its neighbours.
    """
    line = pa.struct([("line", pa.string()), ("kind", pa.int32())])
    ddl = "array<struct<line:string,kind:int>>"

    def split(html: pa.Array) -> pa.Array:
        return pa.array([[{"line": t, "kind": k} for t, k in page_lines(h.as_py())] for h in html], pa.list_(line))

    def compare(own: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        def pairs(lines: pa.Scalar) -> list[tuple[str, int]]:
            return [(x["line"], x["kind"]) for x in lines.as_py() or []]

        out = []
        for o, *near in zip(own, before, after, strict=True):
            lines = pairs(o)
            # A copy of the page says nothing about what surrounds its text.
            others = [n for n in map(pairs, near) if n and n != lines]
            shared = _shared(lines, others[0]) if others else set()
            out.append({"text": _main_text(lines, shared), "n_shared": len(shared)})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_shared", pa.int64())]))

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    path = F.regexp_extract("url", r"^[a-zA-Z]+://[^/?#]*([^?#]*)", 1)
    # Sorts like its parts, as the zero between them comes before all characters of an address.
    address = F.concat_ws("\0", host, path, "url", F.lpad(F.col("page_id").cast("string"), 20, "0"))
    placed = pages.select("page_id", "url", "html", host.alias("host"), address.alias("address"))
    find, count = _range_finder(placed.select("address"), pages_per_range)
    ranges = F.arrow_udf(find, "array<int>")("address")
    lines = placed.select("page_id", "url", "host", "address", F.arrow_udf(split, ddl)("html").alias("lines"), ranges.alias("ranges"))
    lines = lines.select("page_id", "url", "host", "address", "lines", F.posexplode_outer("ranges").alias("visit", "range"))
    lines = lines.repartitionById(count, F.col("range"))
    along = Window.partitionBy("range").orderBy("address")

    def beside(step: int) -> Column:
        same_host = (F.lag("host", step).over(along) == F.col("host")) & (F.col("host") != "")
        return F.when(same_host, F.lag("lines", step).over(along))

    near = lines.withColumns({"before": beside(1), "after": beside(-1)}).where("visit = 0")
    found = near.select("page_id", "url", F.arrow_udf(compare, "text string, n_shared long")("lines", "before", "after").alias("found"))
    return found.select("page_id", "url", "found.text", F.length("found.text").cast("long").alias("n_chars"), "found.n_shared")
