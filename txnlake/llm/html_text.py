"""Main text of web pages by composite text density.

A page becomes a tree without scripts, menus, adverts and the like. Forms and
elements that are hidden or named like adverts, sidebars or comments go only if
the article is elsewhere: pages can be wrapped in one form, or in an element
named after the layout. Each node's density is its characters per tag, adjusted for how much of it is links.
The node whose children's densities sum to the most holds the main text. Other
subtrees beside the path from it to the body belong too, as long articles come in
several sections, but not those that are mostly links. Outside an article element they
also need half the lowest density on that path, or a heading of their own: adverts and
notices that nothing names are short and have neither.

Within a block white space becomes one space; blocks are joined by a line break,
in page order. A null page, or one without main text, gives empty text. Broken
markup is read as browsers do in the common cases: unclosed paragraphs, list
items and cells end where the next begins, stray end tags are ignored.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.session import read_table

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+(?=>)|[^>]*)(?:>|\Z)", re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style noscript template textarea title iframe xmp".split())
NOISE = RAW | frozenset("head nav footer aside menu button select option svg canvas object audio video dialog map".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p "
    "pre section summary table tbody tfoot thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset("p pre blockquote figure figcaption table ul ol dl".split())
#: Words in class, id or role that mark what is not the article.
NOISE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "consent disclaimer disqus footer menu modal nav navbar navigation newsletter notice notices pagination pager popup promo promoted promotion "
    "related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words of those that mark what is often longer than the article.
TALK_WORDS = frozenset("comment comments disqus replies respond".split())
#: Words that make a name say what the page around has or lacks: has-sidebar.
STATE_WORDS = frozenset("has have no not with without".split())
#: An element that may be noise is, if its text is at most so many times as long as the text elsewhere.
FORM, NAME, TALK = 1 / 3, 1.0, 20.0
#: What an open element of a kind ends at.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that unclosed ones inside do not end.
SCOPES = frozenset("ul ol dl table article section div body main blockquote".split())


def named_noise(attributes: str) -> float:
    """``NAME`` or ``TALK`` if an element is hidden or named like noise, or 0."""
    found = NAME if HIDDEN.search(attributes) else 0.0
    for m in NAMED.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            words = re.split("[_-]+", name)
            noise = NOISE_WORDS.intersection(words)
            if "widget" in noise and words[0] != "widget":
                noise -= {"widget"}  # page builders call every part of a page some-widget
            if noise and STATE_WORDS.isdisjoint(words):
                found = max(found, NAME if noise.isdisjoint(TALK_WORDS) else TALK)
    return found


class Page:
    """Nodes of a page in page order, without noise, and their pieces of text."""

    def __init__(self, source: str):
        self.tags, self.parents = ["body"], [-1]
        self.pieces: list[tuple[int, int, str]] = []  # node, block, text
        self.linked: list[bool] = [False]
        self.blocks = [0]  # that each node begins in
        self.doubts: dict[int, float] = {}  # nodes that may be noise
        self.doubt = [-1]  # the innermost of them around each node
        self.articles: set[int] = set()
        self.block = 0
        self.stack: list[tuple[str, int]] = [("body", 0)]  # node -1: within noise
        self.open: defaultdict[str, list[int]] = defaultdict(list)  # places of each element in the stack
        self.scopes = [0]  # places of those in SCOPES
        self._read(source)
        if self.doubts:
            self._drop(self._noise())

    def _read(self, source: str) -> None:
        at, n = 0, len(source)
        while at < n:
            tag = TOKEN.search(source, at)
            self._text(source[at : tag.start() if tag else n])
            if not tag:
                return
            at = tag.end()
            if not tag[2]:
                continue
            name = tag[2].lower()
            if tag[1]:
                self._close(name)
            elif name in RAW:
                end = re.compile(rf"</{name}\s*>", re.I).search(source, at)
                at = end.end() if end else n
            elif name not in ("html", "body"):
                self._open(name, tag[3])

    def _text(self, text: str) -> None:
        node = self.stack[-1][1]
        if node >= 0 and text:
            self.pieces.append((node, self.block, html.unescape(text) if "&" in text else text))

    def _open(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self.block += 1
            self._end_unclosed({"p"})
        if name in CLOSES:
            self._end_unclosed(CLOSES[name])
        if name in VOID:
            if name == "br":
                self._text(" ")
            return
        if name in ("td", "th"):
            self._text(" ")
        parent = self.stack[-1][1]
        if parent < 0 or self._is_noise(name):
            node = -1
        else:
            node = len(self.tags)
            self.tags.append(name)
            self.parents.append(parent)
            self.linked.append(name == "a" or self.linked[parent])
            self.blocks.append(self.block)
            named = named_noise(attributes) if attributes else 0.0
            if name in ("article", "main"):
                if not named:
                    self.articles.add(node)
            elif named or name == "form":
                self.doubts[node] = named or FORM
            self.doubt.append(node if node in self.doubts else self.doubt[parent])
        self.open[name].append(len(self.stack))
        if name in SCOPES:
            self.scopes.append(len(self.stack))
        self.stack.append((name, node))

    def _is_noise(self, name: str) -> bool:
        return name in NOISE or name == "header" and not (self.open["article"] or self.open["main"])

    def _noise(self) -> set[int]:
        """Which of the doubtful nodes are noise. Each is held against the text
        outside links that is known to be none; one with an article inside only
        against other articles."""
        n = len(self.tags)
        size, holds, within = [0] * n, [node in self.articles for node in range(n)], [False] * n
        for node in range(1, n):
            within[node] = holds[node] or within[self.parents[node]]
        own = {d: [0, 0] for d in (-1, *self.doubts)}  # text directly in it, and how much of that is in articles
        for node, _, text in self.pieces:
            if not self.linked[node]:
                chars = len(text.strip())
                size[node] += chars
                own[self.doubt[node]][0] += chars
                own[self.doubt[node]][1] += chars * within[node]
        for node in range(n - 1, 0, -1):
            size[self.parents[node]] += size[node]
            holds[self.parents[node]] |= holds[node]
        (known, in_articles), noise = own[-1], set()
        for d in sorted(self.doubts, key=lambda d: (self.doubts[d] == TALK, not holds[d], -size[d], d)):
            if self.doubt[self.parents[d]] in noise or size[d] <= self.doubts[d] * (in_articles if holds[d] else known):
                noise.add(d)
            else:
                known += own[d][0]
                in_articles += own[d][1]
        return noise

    def _drop(self, roots: set[int]) -> None:
        """Take out nodes with all they hold."""
        place, kept = [0], [0]
        for node in range(1, len(self.tags)):
            gone = node in roots or place[self.parents[node]] < 0
            place.append(-1 if gone else len(kept))
            if not gone:
                kept.append(node)
        self.tags, self.linked, self.blocks = ([x[k] for k in kept] for x in (self.tags, self.linked, self.blocks))
        self.parents = [-1, *(place[self.parents[k]] for k in kept[1:])]
        self.pieces = [(place[node], block, text) for node, block, text in self.pieces if place[node] >= 0]

    def _end(self, place: int) -> None:
        """End the element at a place of the stack with all inside it."""
        while len(self.stack) > place:
            name, _ = self.stack.pop()
            self.open[name].pop()
            if name in SCOPES:
                self.scopes.pop()

    def _end_unclosed(self, kinds: set[str]) -> None:
        place = max((self.open[k][-1] for k in kinds if self.open[k]), default=0)
        if place > self.scopes[-1]:
            self._end(place)

    def _close(self, name: str) -> None:
        if name in BLOCKS:
            self.block += 1
        if self.open[name]:
            self._end(self.open[name][-1])

    def densities(self) -> list[float]:
        """Composite text density of each node: characters per tag, raised or
        lowered by the ratio of its text to its links against the page's."""
        n = len(self.tags)
        chars, links, tags, link_tags = [0] * n, [0] * n, [1] * n, [int(t == "a") for t in self.tags]
        for node, _, text in self.pieces:
            size = len(text.strip())
            chars[node] += size
            links[node] += size * self.linked[node]
        for node in range(n - 1, 0, -1):
            for counts in (chars, links, tags, link_tags):
                counts[self.parents[node]] += counts[node]
        out, share = [], links[0] / max(chars[0], 1)
        for c, lc, t, lt in zip(chars, links, tags, link_tags, strict=True):
            base = math.log(c * lc / max(c - lc, 1) + share * c + math.e)
            out.append(c / t * math.log(max(c * t / (max(lc, 1) * max(lt, 1)), 1) + 1) / math.log(base + 1) if c else 0.0)
        return out

    def link_lists(self) -> list[bool]:
        """Which nodes are mostly links. Parts of a line count as the line does."""
        n = len(self.tags)
        chars, links, lines = [0] * n, [0] * n, {}
        for node, block, text in self.pieces:
            size, line = len(text.strip()), lines.setdefault(block, [0, 0])
            chars[node] += size
            line[0] += size
            if self.linked[node]:
                links[node] += size
                line[1] += size
        for node in range(n - 1, 0, -1):
            chars[self.parents[node]] += chars[node]
            links[self.parents[node]] += links[node]
        out = []
        for node, tag in enumerate(self.tags):
            line = lines.get(self.blocks[node], (0, 0))
            out.append(2 * links[node] > chars[node] and (tag in BLOCKS or 2 * line[1] > line[0]))
        return out

    def main_nodes(self) -> list[bool]:
        """Which nodes belong to the main text."""
        density, n = self.densities(), len(self.tags)
        sums = [0.0] * n
        for node in range(1, n):
            sums[self.parents[node]] += density[node]
        best = max(range(n), key=sums.__getitem__)
        path, node = {best}, best
        while node > 0:
            node = self.parents[node]
            path.add(node)
        least = min(density[node] for node in path) / 2
        headed, sheltered = [t in HEADINGS for t in self.tags], [False] * n
        for node in range(n - 1, 0, -1):
            headed[self.parents[node]] |= headed[node]
        lists, kept = self.link_lists(), [False] * n
        for node in range(n):
            parent = self.parents[node]
            sheltered[node] = self.tags[node] in ("article", "main") or parent >= 0 and sheltered[parent]
            if node == best or parent >= 0 and kept[parent]:
                kept[node] = True
            elif parent in path and node not in path:
                dense = density[node] >= least or headed[node] or sheltered[parent] or self.tags[node] not in BLOCKS
                kept[node] = self.tags[node] in PROSE or dense and not lists[node]
        return [k or node in path for node, k in enumerate(kept)]

    def main_text(self) -> str:
        kept, blocks = self.main_nodes(), {}
        for node, block, text in self.pieces:
            if kept[node]:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join("".join(b).split()) for b in blocks.values())
        return "\n".join(line for line in lines if line)


def main_text(page: Column | str) -> Column:
    """The main text of a column of HTML pages."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([Page(p.as_py() or "").main_text() for p in pages], pa.string())

    return extract(page)


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every crawled page as plain text."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
