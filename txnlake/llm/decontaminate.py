"""Benchmark decontamination with a generalised suffix automaton.

Texts are compared as words: runs of digits, letters a-z (A-Z in lower case) and
non-ASCII characters. Training words stream through an automaton of all
benchmark items, which knows the longest stretch ending at each word that also
occurs in an item. Stretches of ``WINDOW`` words, or a whole item if it is
shorter, are contamination.

The benchmark is small beside the corpus but has no fixed size, so it is dealt
into blocks of a bounded number of words, each with an automaton of its own. A
null text has no words and is clean; so is everything if there are no items.
Items with the same text and different ids all count. An item without an id hits
words like any other, but is not among the items found.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.session import read_table

WINDOW = 13
LEAST_SHARE = 20  # contaminated if one word in so many is hit
BLOCK_WORDS = 500_000
_letters = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_letters).split()


class SuffixAutomaton:
    """Every stretch of words of the items, with the items that each stretch of
    ``window`` words, or whole shorter item, occurs in."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window, self.numbers = window, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        items = [(i, [self.numbers.setdefault(w, len(self.numbers)) for w in words]) for i, words in items if words]
        for _, item in items:
            last = 0
            for w in item:
                last = self._extend(last, w)
        self.found: dict[int, dict[int, set[str]]] = {}  # state: length: items
        for i, item in items:
            n, state, length = min(window, len(item)), 0, 0
            for w in item:
                state, length = self.step(state, length, w)
                at = self._shortest_holding(state, n)
                if length >= n:
                    self.found.setdefault(at, {}).setdefault(n, set()).add(i)
        self.least = min((min(len(item), window) for _, item in items), default=window)
        self.report = [-1] * len(self.link)  # nearest state on the way to the root, itself included, with findings
        for s in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.report[s] = s if s in self.found else self.report[self.link[s]]

    def _extend(self, last: int, w: int) -> int:
        if w in self.next[last]:
            q = self.next[last][w]
            return q if self.longest[q] == self.longest[last] + 1 else self._split(last, w, q)
        new, p = self._state(self.longest[last] + 1, {}), last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p < 0:
            self.link[new] = 0
        else:
            q = self.next[p][w]
            self.link[new] = q if self.longest[q] == self.longest[p] + 1 else self._split(p, w, q)
        return new

    def _state(self, longest: int, moves: dict[int, int], link: int = 0) -> int:
        self.next.append(moves)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, p: int, w: int, q: int) -> int:
        """Give the shorter stretches of state ``q`` a state of their own."""
        copy = self._state(self.longest[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = copy
            p = self.link[p]
        return copy

    def _shortest_holding(self, state: int, n: int) -> int:
        while self.longest[self.link[state]] >= n:
            state = self.link[state]
        return state

    def step(self, state: int, length: int, w: int) -> tuple[int, int]:
        """The longest stretch that still matches after one more word."""
        while state and w not in self.next[state]:
            state = self.link[state]
            length = self.longest[state]
        return (self.next[state][w], length + 1) if w in self.next[state] else (0, 0)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Stretches of the text that are contamination, as (first word, end),
        in order and apart, and the items found."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        known = np.fromiter(map(self.numbers.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known >= 0, [False]]).astype(np.int8)))
        for first, end in edges.reshape(-1, 2).tolist():
            if end - first < self.least:
                continue  # no item fits between two words that no item has
            state = length = 0
            for at, w in enumerate(known[first:end].tolist(), first + 1):
                state, length = self.step(state, length, w)
                s, reach = self.report[state], 0
                while s > 0:
                    for n, found in self.found[s].items():
                        if n <= length:
                            items |= found
                            reach = max(reach, n)
                    s = self.report[self.link[s]]
                if reach:
                    start = at - reach
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at))
        return spans, items


FOUND = "struct<n_words:long,spans:array<struct<first:int,end:int>>,items:array<string>>"
_built: dict[str, SuffixAutomaton] = {}


def _scanner(spark: SparkSession, items: list[tuple[str, str]]):
    key = hashlib.sha256(repr(items).encode("utf-8", "surrogatepass")).hexdigest()
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        if key not in _built:
            _built[key] = SuffixAutomaton((i, words_of(t)) for i, t in shared.value)
        rows = []
        for text in texts:
            words = words_of(text.as_py())
            spans, found = _built[key].scan(words)
            rows.append({"n_words": len(words), "spans": [{"first": a, "end": b} for a, b in spans], "items": sorted(found - {None})})
        span = pa.struct([("first", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return scan


def _n_hit(spans: Column) -> Column:
    """Words within any of the spans, which may overlap."""
    start = F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n"))

    def add(s, x):
        return F.struct(F.greatest(s["to"], x["end"]).alias("to"), (s["n"] + F.greatest(x["end"] - F.greatest(s["to"], x["first"]), F.lit(0))).alias("n"))

    return F.aggregate(F.array_sort(spans), start, add, lambda s: s["n"])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` and a column ``contamination``: its number of words
    (``n_words``), the hit stretches (``spans``), how many words they cover
    (``n_hit``), the ids of the items found (``items``), and whether that is
    enough to count as contaminated (``contaminated``). A column of that name
    in ``docs`` is replaced."""
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = total // BLOCK_WORDS + 1
    found = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        rows = sorted({(r.item_id, r.text) for r in block.toLocalIterator()}, key=lambda item: (item[0] is None, item[0] or "", item[1]))
        found.append(_scanner(spark, rows)("text"))
    docs = docs.withColumn("contamination", F.array(*found))
    all_of = F.col("contamination")
    spans, names = F.flatten(all_of["spans"]), F.array_sort(F.array_distinct(F.flatten(all_of["items"])))
    docs = docs.withColumn("contamination", F.struct(all_of[0]["n_words"].alias("n_words"), F.array_sort(spans).alias("spans"), _n_hit(spans).alias("n_hit"), names.alias("items")))
    hit, n = F.col("contamination.n_hit"), F.col("contamination.n_words")
    return docs.withColumn("contamination", F.col("contamination").withField("contaminated", (hit > 0) & (LEAST_SHARE * hit >= n)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    marked = find_contamination(docs.withColumn("_row", F.struct("*")), benchmark)
    return marked.where("not contamination.contaminated").select("_row.*")


def _without(text: str | None, spans: list[dict]) -> str | None:
    """The text without the words of the spans and what stands between them."""
    if not text or not spans:
        return text
    source = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in re.finditer(rb"[^ ]+", source.translate(_letters))]
    kept, at = [], 0
    for span in spans:
        kept.append(source[at : max(at, words[span["first"]][0])])
        at = max(at, words[span["end"] - 1][1])
    return b"".join([*kept, source[at:]]).decode("utf-8", "surrogatepass")


def cut_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every hit stretch cut out of ``text``, for documents that
    are worth keeping without the benchmark passages they quote."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([_without(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist(), strict=True)], pa.string())

    marked = find_contamination(docs.withColumn("_row", F.struct("*")), benchmark)
    cleaned = F.col("_row").withField("text", cut("text", "contamination.spans"))
    return marked.select(cleaned.alias("_row")).select("_row.*")


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words shared with benchmark items, and which items,
    to keep test questions out of training data."""
    marked = find_contamination(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
