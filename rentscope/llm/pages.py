"""The main text of web pages, by differencing each page with its nearest neighbour."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import read_table

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template svg iframe object canvas audio video head textarea select".split())
#: Elements around the main text.
FRAME = frozenset("nav footer aside form menu dialog button".split())
#: Words in a class, id or role that mark such parts, alone or with words of layout.
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar aside footer cookie cookies consent notice popup modal newsletter subscribe share sharing social related "
    "comment comments disqus complementary contentinfo search login".split())
LAYOUT_WORDS = frozenset(
    "area bar block body bottom box button buttons container content form group header icons inner item items left line link links list "
    "main page panel post posts primary right row section secondary site slot text title top unit widget wrap wrapper".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead "
    "title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
_MARKS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


class Line(NamedTuple):
    text: str
    framed: bool  # inside a menu, footer, advert or the like
    inside: bool  # inside the page's article or main element
    doubtful: bool = False  # inside a part whose name only hints at such a frame


def _frame_marks(attributes: str) -> tuple[bool, bool]:
    """Whether a class, id or role names a frame (``ad-slot``), and whether one only holds such a word (``share-price``)."""
    sure = doubtful = False
    for m in _MARKS.finditer(attributes):
        for name in m[1].lower().strip("\"'").split():
            words = [w for w in re.split(r"[^a-z]+", name) if w]
            if not FRAME_WORDS.isdisjoint(words):
                sure = sure or all(w in FRAME_WORDS or w in LAYOUT_WORDS for w in words)
                doubtful = True
    return sure, doubtful


def page_lines(page: str | None) -> list[Line]:
    """Every block of text in page order, white space folded and character references decoded."""
    page, lines, parts = page or "", [], []
    open_tags: list[tuple[str, bool, bool, bool]] = []  # tag, framed, inside, doubtful
    framed = inside = doubtful = False
    at = 0

    def close_block() -> None:
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            lines.append(Line(text, framed, inside, doubtful))
        parts.clear()

    while True:
        m = _TOKEN.search(page, at)
        parts.append(page[at : m.start() if m else len(page)])
        if m is None:
            break
        at, (slash, tag, attributes) = m.end(), m.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if slash:
            depth = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag), None)
            if depth is not None:
                _, framed, inside, doubtful = open_tags[depth]
                del open_tags[depth:]
        elif tag in HIDDEN:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            if end is None and tag == "head":  # a head without an end stops where the body starts
                end = re.compile(r"(?=<body)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            open_tags.append((tag, framed, inside, doubtful))
            sure, hint = _frame_marks(attributes) if tag not in ("html", "body") else (False, False)
            framed = framed or tag in FRAME or (tag == "header" and not inside) or sure
            doubtful = doubtful or hint
            inside = inside or (tag in ("article", "main") and not framed)
    close_block()
    return lines


def _common_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` with every beginning of ``b``, one row of the table at a time."""
    row = np.zeros(len(b) + 1, np.int32)
    for x in a:
        row[1:] = np.maximum(row[1:], row[:-1] + (b == x))
        np.maximum.accumulate(row, out=row)
    return row


def _align(a: np.ndarray, b: np.ndarray, at: int) -> Iterator[int]:
    """Places in ``a``, counted from ``at``, on a longest common subsequence with ``b``.

    Equal ends are matched at once. The rest is halved where the lengths of
    both halves add up to the most, which takes memory for one row only.
    """
    parts = [(a, b, at)]
    while parts:
        a, b, at = parts.pop()
        n = min(len(a), len(b))
        apart = np.flatnonzero(a[:n] != b[:n])
        same = int(apart[0]) if len(apart) else n
        yield from range(at, at + same)
        a, b, at, n = a[same:], b[same:], at + same, n - same
        apart = np.flatnonzero(a[len(a) - n:][::-1] != b[len(b) - n:][::-1])
        same = int(apart[0]) if len(apart) else n
        yield from range(at + len(a) - same, at + len(a))
        a, b = a[:len(a) - same], b[:len(b) - same]
        if len(a) == 1 and (b == a[0]).any():
            yield at
        elif len(a) > 1 and len(b):
            half = len(a) // 2
            cut = int(np.argmax(_common_lengths(a[:half], b) + _common_lengths(a[half:][::-1], b[::-1])[::-1]))
            parts += [(a[:half], b[:cut], at), (a[half:], b[cut:], at + half)]


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Places of ``lines`` on a longest common subsequence with ``other``."""
    names = {x: k for k, x in enumerate(set(lines) & set(other))}
    kept = [k for k, x in enumerate(lines) if x in names]
    a = np.array([names[lines[k]] for k in kept], np.int32)
    b = np.array([names[x] for x in other if x in names], np.int32)
    return {kept[k] for k in _align(a, b, 0)}


def main_text(lines: list[Line], neighbour: list[Line] | None) -> tuple[str, int]:
    """The page without lines shared with its neighbour and without framed parts, and the number of shared lines.

    A page that says where its article is keeps nothing around it. Inside,
    shared lines go where the name of their part hints at a frame, so a
    ``related-offers`` box that comes again goes, while ``share-price``
    figures of this page and sentences that two articles quote stay.
    """
    shared = shared_lines([x.text for x in lines], [x.text for x in neighbour]) if neighbour else set()
    article = any(x.inside and not x.framed for x in lines)
    kept = [x.text for k, x in enumerate(lines)
            if not x.framed and (x.inside or not article) and not (k in shared and (x.doubtful or not article))]
    return "\n".join(kept), len(shared)


def _likeness(a: str, b: str) -> int:
    """Leading path segments that two URLs of a host share; -1 for different hosts or none."""
    x, y = a.split("/"), b.split("/")
    same = next((k for k, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))
    return same if same and x[0] else -1


def _content(lines: list[Line]) -> list[str]:
    return [x.text for x in lines if not x.framed]


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    before: tuple[str, list[Line]] | None = None
    held: list[tuple] = []  # successive pages of equal content, which say nothing about each other

    def finish(after: tuple[str, list[Line]] | None) -> Iterator[tuple]:
        for page, url, place, lines in held:
            near = [(_likeness(place, other[0]), -k, other[1]) for k, other in enumerate((before, after)) if other]
            best = max(near, key=lambda x: x[:2], default=(-1, 0, None))
            text, shared = main_text(lines, best[2] if best[0] > 0 else None)
            yield page, url, text, len(text), shared

    columns = ["page_id", "url", "text", "n_chars", "n_shared"]
    for batch in batches:
        out = []
        for page, url, place, source in zip(batch["page_id"], batch["url"], batch["place"], batch["html"]):
            lines = page_lines(source)
            if held and lines == held[-1][3]:
                lines = held[-1][3]  # one copy in memory
            elif held and _content(lines) != _content(held[-1][3]):
                out += finish((place, lines))
                before, held = held[-1][2:], []
            held.append((None if pd.isna(page) else int(page), url, place, lines))
        yield pd.DataFrame(out, columns=columns).astype({"page_id": "Int64"})
    if held:
        yield pd.DataFrame(finish(None), columns=columns).astype({"page_id": "Int64"})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, text, n_chars and n_shared (lines that the nearest page has too).

    Pages are sorted by host and URL path, so a page's nearest relatives are
    its neighbours; copies are passed over, and of the next pages on either side
    the one with more leading path segments in common is aligned with it, line
    by line. Pages stream by one at a time, and a busy
    host spreads over many tasks. At the edge of a task only one neighbour is seen.

    A null or empty page has an empty text. Pages without a URL, or alone on
    their host, are cleaned by their markup only.
    """
    place = F.concat(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]*)", 1)),
                     F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://[^/?#]*([^?#]*)", 1))
    sorted_pages = (pages.select("page_id", "url", "html", place.alias("place"))
                    .repartitionByRange("place", "page_id").sortWithinPartitions("place", "page_id"))
    return sorted_pages.mapInPandas(_extract, "page_id long, url string, text string, n_chars long, n_shared long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
