"""Byte-pair encoding and decoding of text columns.

The encoder speculates and verifies. A greedy longest match proposes tokens for
each distinct word; one vectorised pass then tests every adjacent pair of
proposed tokens, and a word whose pairs are all compatible is already encoded
exactly as merging would have done. Only the others are merged step by step.

Why the test is enough: merges happen in order of rank, and a merge only uses
symbols made by earlier ones. A boundary between two tokens therefore survives
unless some symbol on the left token's right edge and some symbol on the right
token's left edge have a merge that ranks before the merges which absorb them.

Texts that are null encode like empty ones: no tokens, and empty decoded text.
Special tokens written out in a text become that special token, as in the
tokenizer's own default.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from txnlake.session import read_table

END = "\0"  # closes a word; replaces the vocabulary's end-of-word suffix
NEVER = np.int64(2**40)  # rank of a pair that has no merge
MOST_WORDS = 500_000  # distinct words remembered by a Python worker
SHORT = 40  # symbols of words that are merged together
CHUNK_CHARS = 2_000_000  # text looked up at once


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each
    byte: itself where printable, else the next free code point from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = iter(range(256, 512))
    return [chr(b if b in printable else next(shifted)) for b in range(256)]


class Memory(dict):
    """Numbers words in order of appearance and notes the new ones."""

    def __init__(self, words):
        super().__init__((w, k) for k, w in enumerate(words))
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = k = len(self)
        self.new.append(word)
        return k


class WordBpe:
    """A byte-level BPE vocabulary whose words end in a suffix, read from a
    ``tokenizers`` JSON file's content."""

    def __init__(self, spec: dict):
        self.spec = {n: spec[n] for n in ("normalizer", "pre_tokenizer")}
        model, suffix = spec["model"], spec["model"].get("end_of_word_suffix")
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if not suffix or steps != ["NFC", "Replace", "Lowercase"] or split["behavior"] != "Removed" or spec["decoder"]:
            raise ValueError("expected a lower-casing word-end BPE vocabulary without a decoder")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"]):
            raise ValueError("special tokens with matching options are not supported")

        def own(token: str) -> str:
            return token.removesuffix(suffix) + END if token.endswith(suffix) else token

        vocab = {own(t): i for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.strings = [""] * self.size
        for t, i in [*model["vocab"].items(), *self.special.items()]:
            self.strings[i] = t

        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([vocab[own(a)] for a, _ in merges], dtype=np.int64)
        right = np.array([vocab[own(b)] for _, b in merges], dtype=np.int64)
        made = np.array([vocab[own(a) + own(b)] for a, b in merges], dtype=np.int64)
        rank = np.arange(len(merges), dtype=np.int64)
        self.left, self.right = np.full(self.size, -1), np.full(self.size, -1)
        self.made_at = np.full(self.size, -1, dtype=np.int64)
        self.left[made], self.right[made], self.made_at[made], self.made = left, right, rank, made
        if len(np.unique(made)) != len(made) or (np.maximum(self.made_at[left], self.made_at[right]) >= rank).any():
            raise ValueError("merges must be listed in the order in which they were learned")
        keys = left * self.size + right
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], rank[order]
        self.merge_of = dict(zip(keys.tolist(), zip(rank.tolist(), made.tolist(), strict=True), strict=True))

        self.base = {t: i for t, i in vocab.items() if self.made_at[i] < 0}
        stable = self._stable()
        self.tokens = {t: i for t, i in vocab.items() if stable[i]}
        self.matcher = ahocorasick.Automaton()
        for t, i in self.tokens.items():
            self.matcher.add_word(t, i)
        self.matcher.make_automaton()
        self.lengths = np.array([len(own(t)) for t in self.strings])
        self.symbols = byte_symbols()
        self.byte_map = {b: s for b, s in enumerate(self.symbols)}
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.latin_pattern = latin_pattern(split["pattern"]["Regex"])
        self.assigned: set[str] = set()
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._forget()

    # Which boundaries survive

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def clash(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging would cross the boundary between tokens ``a`` and
        ``b`` before rank ``until``. Walks back in time over the symbols on
        both sides of the boundary, undoing the latest merge first; of equal
        merges the left one happens first."""
        out, live = np.zeros(len(a), dtype=bool), np.arange(len(a))
        a_ends = np.full(len(a), NEVER) if until is None else until.copy()
        b_ends = a_ends.copy()
        while len(live):
            r = self._rank(a, b)
            hit = (r < a_ends) & (r <= b_ends)
            out[live[hit]] = True
            a_made, b_made = self.made_at[a], self.made_at[b]
            on = ~hit & ((a_made >= 0) | (b_made >= 0))
            live, a, b, a_ends, b_ends, a_made, b_made = (x[on] for x in (live, a, b, a_ends, b_ends, a_made, b_made))
            undo_a = a_made > b_made
            a_ends, b_ends = np.where(undo_a, a_made, a_ends), np.where(undo_a, b_ends, b_made)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return out

    def _stable(self) -> np.ndarray:
        """Vocabulary entries whose string, encoded alone, is that one token."""
        made = np.flatnonzero(self.made_at >= 0)
        stable = np.ones(self.size, dtype=bool)
        stable[made] = ~self.clash(self.left[made], self.right[made], self.made_at[made])
        for t in made[np.argsort(self.made_at[made])]:
            stable[t] &= stable[self.left[t]] and stable[self.right[t]]
        return stable

    @cached_property
    def whole_words(self) -> set[str]:
        """Words proven to be one token, as they appear after normalising."""
        back = {s: b for b, s in enumerate(self.symbols)}
        whole = set()
        for t in self.tokens:
            if t.endswith(END):
                try:
                    whole.add(bytes(back[c] for c in t[:-1]).decode())
                except UnicodeDecodeError:
                    continue  # part of a character
        return whole

    # Words

    @cached_property
    def library(self) -> Library:
        """The tokenizers library's own normalizing and splitting, without its vocabulary."""
        return Library.from_str(json.dumps({"version": "1.0", "added_tokens": [], **self.spec, "model": {"type": "BPE", "vocab": {}, "merges": []}}))

    def words(self, text: str) -> list[str]:
        """Normalise and split; special tokens stand as words of their own."""
        if self.special_pattern and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return [w for p in parts for w in ([p] if p in self.special else self._split(p))]
        return self._split(text)

    def _has_unassigned(self, text: str) -> bool:
        """Whether this Python's Unicode tables lack a character of ``text``."""
        new = set(text) - self.assigned
        if any(unicodedata.category(c) == "Cn" for c in new):
            return True
        self.assigned |= new
        return False

    def _split(self, text: str) -> list[str]:
        if not text.isascii():
            if self._has_unassigned(text):
                # Unicode versions differ in what such characters are.
                text = self.library.normalizer.normalize_str(text)
                return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
            text = unicodedata.normalize("NFC", text)
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                # One character at a time: a capital sigma has one lower case, wherever it stands.
                return self.pattern.findall(text.replace("Σ", "σ").lower())
        return self.latin_pattern.findall(text.lower())

    def merge(self, s: str) -> list[int]:
        """Merge pairs in order of rank, leftmost first."""
        ids = [self.base[c] for c in s[:-2]] + [self.base[s[-2:]]]
        n, size, merge_of = len(ids), self.size, self.merge_of
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(*m, i, ids[i], ids[i + 1]) for i in range(n - 1) if (m := merge_of.get(ids[i] * size + ids[i + 1]))]
        queue = [(r, i, t, a, b) for r, t, i, a, b in queue]
        heapq.heapify(queue)
        while queue:
            _, i, t, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = t, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if m := merge_of.get(t * size + ids[k]):
                    heapq.heappush(queue, (m[0], i, m[1], t, ids[k]))
            if (h := before[i]) >= 0 and (m := merge_of.get(ids[h] * size + t)):
                heapq.heappush(queue, (m[0], h, m[1], ids[h], t))
        return [t for t in ids if t >= 0]

    def merge_all(self, words: list[str]) -> list[list[int]]:
        """``merge`` for many short words at once, one merge in each at a time."""
        ids = np.array([self.base[c] for w in words for c in [*w[:-2], w[-2:]]], dtype=np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) - 1 for w in words])
        out: list[list[int]] = [[]] * len(words)
        ranks = np.append(np.where(owner[1:] == owner[:-1], self._rank(ids[:-1], ids[1:]), NEVER), NEVER)
        while len(ids):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            counts = np.diff(np.append(first, len(ids)))
            best = np.minimum.reduceat(ranks, first)
            if (ready := best == NEVER).any():
                for k, i, n in zip(owner[first[ready]].tolist(), first[ready].tolist(), counts[ready].tolist(), strict=True):
                    out[k] = ids[i : i + n].tolist()
                keep = np.repeat(~ready, counts)
                ids, owner, ranks = ids[keep], owner[keep], ranks[keep]
                continue
            at = np.flatnonzero(ranks == np.repeat(best, counts))
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])]
            ids[at] = self.made[best]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            ids, owner, ranks = ids[keep], owner[keep], ranks[keep]
            for i in (at, at[at > 0] - 1):
                j = np.minimum(i + 1, len(ids) - 1)
                ranks[i] = np.where((j > i) & (owner[i] == owner[j]), self._rank(ids[i], ids[j]), NEVER)
        return out

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each of the distinct ``words``."""
        table, symbols, matches = self.byte_map, self.symbols, self.matcher.iter_long
        mapped = [(w.translate(table) if w.isascii() else "".join(map(symbols.__getitem__, w.encode()))) + END for w in words]
        out = [[t for _, t in matches(s)] for s in mapped]
        sizes = np.fromiter(map(len, out), dtype=np.int64, count=len(out))
        flat = np.fromiter(chain.from_iterable(out), dtype=np.int64, count=int(sizes.sum()))
        owner = np.repeat(np.arange(len(out)), sizes)
        inner = owner[1:] == owner[:-1]
        wrong = np.bincount(owner, self.lengths[flat], minlength=len(out)) != np.fromiter(map(len, mapped), dtype=np.int64, count=len(out))
        wrong[owner[1:][inner][self.clash(flat[:-1][inner], flat[1:][inner])]] = True
        failed = np.flatnonzero(wrong).tolist()
        short = [k for k in failed if len(mapped[k]) <= SHORT]
        for k, ids in zip(short, self.merge_all([mapped[k] for k in short]), strict=True):
            out[k] = ids
        for k in failed:
            if len(mapped[k]) > SHORT:
                out[k] = self.merge(mapped[k])
        return out

    # Texts

    def _forget(self) -> None:
        """Start the memory of encoded words afresh; it only saves time."""
        self.known = Memory(self.special)
        self.ids = np.array([*self.special.values()], dtype=np.int32)
        self.starts = np.arange(len(self.special) + 1, dtype=np.int64)

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` the tokens of each word begin and end."""
        if len(self.known) > MOST_WORDS:
            self._forget()
        at = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        if new := self.known.new:
            encoded = self.encode_words(new)
            sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(new))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), dtype=np.int32, count=int(sizes.sum()))])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.known.new = []
        return self.starts[at], self.starts[at + 1]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text begins and ends."""
        ids, sizes = [], []
        for part in chunks(texts):
            split = [self.words(t) for t in part]
            first, last = self.look_up(list(chain.from_iterable(split)))
            ends = np.concatenate([[0], np.cumsum(last - first)])
            ids.append(self.ids[np.repeat(first - ends[:-1], last - first) + np.arange(ends[-1])])
            bounds = np.cumsum([0, *map(len, split)])
            sizes.append(np.diff(ends[bounds]))
        flat = np.concatenate(ids) if ids else np.zeros(0, dtype=np.int32)
        return flat, np.concatenate([[0], *map(np.asarray, sizes)]).cumsum()


def latin_pattern(pattern: str) -> re.Pattern:
    """The same split for text of the first 256 characters, with its classes
    written out for the faster matcher."""
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        members = "".join(re.escape(chr(i)) for i in range(256) if regex.match(kind, chr(i)))
        pattern = pattern.replace(kind, members)
    return re.compile(pattern)


def chunks(texts: list[str], most_chars: int = CHUNK_CHARS):
    """Runs of consecutive texts of a bounded size together, one text at least."""
    part, chars = [], 0
    for t in texts:
        if part and chars + len(t) > most_chars:
            yield part
            part, chars = [], 0
        part.append(t)
        chars += len(t)
    if part:
        yield part


_loaded: dict[str, WordBpe] = {}


class Tokenizer:
    """Column functions over one vocabulary file.

    The file is read once where the job is planned; its text (a few MB, fixed
    by the vocabulary) is broadcast. ``path`` defaults to ``word_bpe_49k.json``
    in the folder named by ``TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        with open(path, encoding="utf-8") as f:
            text = f.read()
        self._key = hashlib.sha256(text.encode()).hexdigest()
        self._text = spark.sparkContext.broadcast(text)

    def model(self) -> WordBpe:
        """The vocabulary, built once in each Python worker."""
        if self._key not in _loaded:
            _loaded[self._key] = WordBpe(json.loads(self._text.value))
        return _loaded[self._key]

    def __getstate__(self):
        return {"_key": self._key, "_text": self._text}

    def encode(self, text: Column | str) -> Column:
        """Token ids of a text column; an empty array for null."""

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            ids, bounds = self.model().encode([t or "" for t in texts.to_pylist()])
            return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Text of a token-id column: token strings joined by one space, as
        this kind of vocabulary decodes; empty for null or no tokens."""

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            ids = pc.fill_null(ids, pa.scalar([], ids.type)) if ids.null_count else ids
            strings = pa.array(self.model().strings).take(ids.flatten())
            lengths = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))])
            return pc.binary_join(pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), strings), " ")

        return decode(ids)


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``doc_id``, its ``token_ids`` and the ``decoded`` text, for every row."""
    encoded = docs.select("doc_id", tokenizer.encode("text").alias("token_ids"))
    return encoded.select("doc_id", "token_ids", tokenizer.decode("token_ids").alias("decoded"))


def encoding_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens and SHA-256 digests of the encoded
    ids and of the decoded text, to compare tokenizations across systems."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), Tokenizer(spark))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
