"""Main text of web pages: containers are scored per page, and pages of a host vote.

Most pages of a host come from a few templates. The container with most of a page's running
text gives the page's vote for a path of tags and classes, in which numbers are left out.
Spark counts the votes per host, and each page's text is then taken from the host's winning
path, so that a page with little text or with long remarks below it does not go its own way.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.urls import host_of
from ridgeline.session import stored

CONTAINERS = frozenset("body main article section div table td".split())
#: Elements that never hold running text of the page.
ASIDE = frozenset(
    "head nav footer aside form noscript template iframe object svg math canvas audio video "
    "button select fieldset dialog menu".split()
)
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp noembed noframes".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that end where the next one of their kind begins.
LOOSE = frozenset("p li dt dd tr td th option".split())
#: Parts of class names, ids and roles that mark menus, notices, adverts, remarks and the like.
MARKS_ASIDE = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar masthead sidebar footer "
    "comment comments disqus reply replies respond cookie cookies consent gdpr notice notices notification "
    "alert banner popup modal overlay newsletter subscribe subscription signup login share sharing social "
    "related recommended widget complementary contentinfo search".split()
)
#: Parts of class names that say what a container has or lacks, not what it is.
ABOUT = frozenset("with without has no free".split())
#: Parts of class names of headers that hold the headline of an article.
HEADLINE = frozenset("article post entry story content section".split())

_TAG = re.compile(
    r"<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|<[!?][^>]*+>", re.DOTALL
)
_ATTRIBUTE = re.compile(r"(?<![^\s\"'/])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_NUMBERED = re.compile(r"[^\s_-]*\d[^\s_-]*")


@dataclass
class Page:
    """Containers of a page, and its text in pieces, each with its container.

    ``steps`` maps a path and the next step to the longer path's number; 0 is the empty path.
    """

    steps: dict[tuple[int, str], int] = field(default_factory=dict)
    parents: list[int] = field(default_factory=lambda: [0])
    paths: list[int] = field(default_factory=lambda: [0])
    frames: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: [""])
    pieces: list[tuple[int, str]] = field(default_factory=list)
    running: list[int] = field(default_factory=lambda: [0])

    def add(self, parent: int, step: str, tag: str) -> int:
        self.parents.append(parent)
        self.paths.append(self.steps.setdefault((self.paths[parent], step), len(self.steps) + 1))
        own = len(self.parents) - 1
        frame = self.frames[parent]
        outermost = tag == "article" and self.tags[frame] != "article" or tag == "main" and not frame
        self.frames.append(own if outermost else frame)
        self.tags.append(tag)
        self.running.append(0)
        return own

    def path(self, container: int) -> str:
        """The path of a container as text."""
        names = {number: (before, step) for (before, step), number in self.steps.items()}
        at, steps = self.paths[container], []
        while at:
            at, step = names[at]
            steps.append(step)
        return "/".join(reversed(steps))

    def number(self, path: str) -> int | None:
        """The number of a path, or none if the page has no such container."""
        at: int | None = 0
        for step in path.split("/") if path else ():
            at = self.steps.get((at, step))
            if at is None:
                return None
        return at

    def best(self) -> int:
        """The innermost container with more than half of the running text, or its article or ``main``."""
        total = [*self.running]
        for own in range(len(total) - 1, 0, -1):
            total[self.parents[own]] += total[own]
        found = max((own for own in range(len(total)) if 2 * total[own] > total[0]), default=0)
        return self.frames[found] or found

    def text(self, path: int) -> str:
        """The text of all containers with this path, blocks and white space as one blank."""
        inside = [False] * len(self.parents)
        for own, parent in enumerate(self.parents):
            inside[own] = self.paths[own] == path or (own > 0 and inside[parent])
        return " ".join("".join(piece for own, piece in self.pieces if inside[own]).split())


def _marks(attributes: str) -> tuple[str, bool]:
    """The classes with numbers left out, and whether they, the id or the role mark an aside."""
    classes, aside = "", False
    for name, *values in _ATTRIBUTE.findall(attributes):
        value = unescape("".join(values)).lower()
        for word in value.split():
            parts = _WORD.findall(word)
            aside |= not MARKS_ASIDE.isdisjoint(parts) and ABOUT.isdisjoint(parts)
            aside |= "header" in parts and HEADLINE.isdisjoint(parts)
        if name.lower() == "class":
            classes = "".join("." + _NUMBERED.sub("*", word).replace("/", "") for word in sorted(value.split()))
    return classes, aside


def read_page(html: str, by_name: bool = True) -> Page:
    """Containers and text of a page, without asides, scripts and markup.

    Asides are told by tag and, if ``by_name``, also by the names of classes. An element that
    is never closed ends with its container.
    """
    page = Page()
    # open elements that matter: tag, its container, whether it is an aside, a link
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    number_open: Counter[str] = Counter()

    def leave() -> str:
        name = stack.pop()[0]
        number_open[name] -= 1
        return name

    at = 0
    while True:
        tag = _TAG.search(html, at)
        _, container, aside, link = stack[-1]
        if not aside and (piece := html[at : tag.start() if tag else len(html)]):
            page.pieces.append((container, unescape(piece)))
            page.running[container] += 0 if link else len(piece.strip())
        if not tag:
            return page
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE and not aside:
            page.pieces.append((container, " "))
        if tag[1]:
            while number_open[name] and leave() != name:
                pass
            continue
        if name in RAW:
            end = re.compile(f"</{name}[^>]*>?", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in EMPTY:
            continue
        if stack[-1][0] in LOOSE and (stack[-1][0] == name or (stack[-1][0] == "p" and name not in INLINE)):
            leave()
        if name == "a" and stack[-1][0] == "a":
            leave()
        _, container, aside, link = stack[-1]
        classes, marked = _marks(tag[3]) if tag[3] else ("", False)
        own = name in ASIDE or (name == "header" and not page.frames[container])
        own |= by_name and marked and name not in ("html", "body", "main")
        if name in CONTAINERS and not aside and not own:
            stack.append((name, page.add(container, name + classes, name), False, link))
        elif own or name in CONTAINERS or name == "a" or (aside and number_open[name]):
            stack.append((name, container, aside or own, link or name == "a"))
        else:
            continue
        number_open[name] += 1


def pages_read(html: str) -> Page:
    """``read_page``, and without regard to names if nothing else is left of the page."""
    page = read_page(html)
    return page if any(page.running) else read_page(html, by_name=False)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = []
        for html in batch.column("html"):
            page = pages_read(html.as_py() or "")
            paths.append(page.path(page.best()) if any(page.running) else None)
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])


def host_paths(pages: DataFrame, least_share: float = 0.1) -> DataFrame:
    """``host`` and its winning ``paths``, most votes first.

    ``pages`` has ``host`` and ``html``. A path wins with ``least_share`` of the votes of its
    host, so a host has at most ``1 / least_share`` of them. Pages without text don't vote.
    """
    votes = pages.mapInArrow(_votes, "host string, path string").where("path is not null")
    counts = stored(votes.groupBy("host", "path").agg(F.count("*").alias("n")), "path-votes")
    totals = counts.groupBy("host").agg(F.sum("n").alias("total"))
    winning = counts.join(totals, "host").where(F.col("n") >= least_share * F.col("total"))
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("rest"), "path")))
    return winning.groupBy("host").agg(ordered["path"].alias("paths"))


def main_text(page: Page, paths: list[str]) -> tuple[str | None, str]:
    """Path and text: of the page's own choice if it is among ``paths``, else of the first that has text.

    If none has any, the page's own choice stands.
    """
    best = page.best()
    own = page.path(best)
    for path in [own] if own in paths else [*paths, own]:
        number = page.number(path)
        text = "" if number is None else page.text(number)
        if text:
            return path, text
    return None, ""


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for html, paths in zip(batch.column("html"), batch.column("paths")):
            found.append(main_text(pages_read(html.as_py() or ""), paths.as_py() or []))
        path, text = (pa.array(column, pa.string()) for column in zip(*found)) if found else [pa.array([], pa.string())] * 2
        yield pa.RecordBatch.from_arrays([batch.column("row"), text, path], ["row", "text", "text_path"])


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Replace the markup of each page by its main text.

    Returns the columns of ``pages`` but ``html``, with ``text`` and ``text_path``, the tags and
    classes it was found under; existing columns with these names are replaced. The text is
    that of an article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and remarks of readers, its blocks joined by one blank. A null or empty page, or one
    without any text, has an empty text and no path. Pages without a host in their ``url`` count
    as one host. Repeated pages each get a row and a vote.
    """
    rows = pages.select(
        F.struct(*(F.col(c) for c in pages.columns if c.lower() not in (html.lower(), "text", "text_path"))).alias("row"),
        host_of(url).alias("host"),
        F.col(html).alias("html"),
    )
    paths = stored(host_paths(rows.select("host", "html")), "host-paths")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, text_path string"
    return rows.join(paths, "host", "left").select("row", "html", "paths").mapInArrow(_texts, schema).select("row.*", "text", "text_path")
