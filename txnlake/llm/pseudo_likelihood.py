"""Language-model scores by masked pseudo-likelihood.

A small network sees the two words on either side of a masked word and predicts
it. A document's score is the sum of the log-probabilities of all its words, each
given its neighbours.

The network predicts a word's class from its neighbours. The most common words are
classes of their own, rarer ones share classes by their ending; a word's chance within
its class is its share of the class's words in the corpus. The vocabulary is every word
of the corpus: those that occur more than once are listed with their counts, 12 bytes
each, and any other word counts as seen once.

Training masks every word of every document in turn: each task trains a copy of the
network on its rows, and the copies are averaged, weighted by words seen. What reaches
the driver is the listed counts and one network, whose size is fixed.

Null texts and texts without words have no words and score 0.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.bpe import chunks
from txnlake.session import new_run_dir, read_table

COMMON = 95  # words with a class of their own
ENDINGS = 32  # classes of the others
EDGE = COMMON + ENDINGS  # stands beyond either end of a text
CLASSES = EDGE + 1
WIDTH = 16
SIDES = (-2, -1, 1, 2)
REMEMBERED = 500_000  # words that a task looks up only once
BATCH = 1_024
RATE = 0.1  # step size, divided by each weight's gradients so far
CHUNK_CHARS = 1_000_000
_keep = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class Vocabulary(dict):
    """Class of each word, remembered as words are met."""

    def __missing__(self, word: bytes) -> int:
        found = COMMON + zlib.crc32(word[-3:]) % ENDINGS
        if len(self) < REMEMBERED:
            self[word] = found
        return found


def word_key(word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True)


class WordCounts(dict):
    """Logarithm of each word's count in the corpus, remembered as words are met."""

    def __init__(self, keys: np.ndarray, logs: np.ndarray):
        self.keys_sorted, self.logs = keys, logs

    def __missing__(self, word: bytes) -> float:
        key = word_key(word)
        at = int(self.keys_sorted.searchsorted(key))
        found = float(self.logs[at]) if at < len(self.logs) and self.keys_sorted[at] == key else 0.0
        if len(self) < REMEMBERED:
            self[word] = found
        return found


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_keep).split()


def read_classes(vocabulary: Vocabulary, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all words in a row, with two edges before, between and after
    texts, and the number of words of each text."""
    edge, out, sizes = np.full(2, EDGE), [np.full(2, EDGE)], []
    for words in texts:
        sizes.append(len(words))
        out += [np.fromiter(map(vocabulary.__getitem__, words), dtype=np.int64, count=len(words)), edge]
    return np.concatenate(out), np.array(sizes, dtype=np.int64)


class WindowNetwork:
    """Neighbours' vectors, by side, add up to a hidden layer that predicts the
    word between them."""

    def __init__(self, counts: np.ndarray):
        rng = np.random.default_rng(7)
        self.inner = rng.normal(0, 0.1, (len(SIDES), CLASSES, WIDTH)).astype(np.float32)
        self.outer = rng.normal(0, 0.1, (WIDTH, CLASSES)).astype(np.float32)
        self.bias = np.log((counts + 1) / (counts.sum() + CLASSES)).astype(np.float32)
        self.seen = [np.full_like(w, 1e-6) for w in (self.inner, self.outer, self.bias)]

    def parameters(self) -> np.ndarray:
        return np.concatenate([self.inner.ravel(), self.outer.ravel(), self.bias])

    def load(self, flat: np.ndarray) -> None:
        a, b = self.inner.size, self.inner.size + self.outer.size
        flat = flat.astype(np.float32)
        self.inner, self.outer, self.bias = flat[:a].reshape(self.inner.shape), flat[a:b].reshape(self.outer.shape), flat[b:]

    def predict(self, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden layer, and the weight of every class before they are made to
        add up to 1, for each row of neighbours."""
        hidden = np.tanh(sum(self.inner[s][near[:, s]] for s in range(len(SIDES))))
        weights = hidden @ self.outer + self.bias
        return hidden, np.exp(weights, out=weights)

    def log_chance(self, near: np.ndarray, word: np.ndarray) -> np.ndarray:
        _, weights = self.predict(near)
        return np.log(weights[np.arange(len(word)), word]) - np.log(weights.sum(axis=1))

    def train(self, near: np.ndarray, word: np.ndarray) -> None:
        hidden, error = self.predict(near)
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(word)), word] -= 1
        error /= len(word)
        back = (error @ self.outer.T) * (1 - hidden * hidden)
        inner = np.empty_like(self.inner)
        for s in range(len(SIDES)):
            near_words = np.zeros((len(word), CLASSES), dtype=np.float32)
            near_words[np.arange(len(word)), near[:, s]] = 1
            inner[s] = near_words.T @ back
        steps = (inner, hidden.T @ error, error.sum(axis=0))
        for weights, step, seen in zip((self.inner, self.outer, self.bias), steps, self.seen, strict=True):
            seen += step * step
            weights -= RATE * step / np.sqrt(seen)


def windows(classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Neighbours of words and the words themselves, in batches."""
    places = np.flatnonzero(classes != EDGE)
    for i in range(0, len(places), BATCH):
        at = places[i : i + BATCH]
        yield np.stack([classes[at + s] for s in SIDES], axis=1), classes[at]


class LanguageModel:
    """Vocabulary and network, as sent to the tasks. ``counts`` has the words of
    each class; ``keys``, in order, and ``logs`` list the words that occur more
    than once."""

    def __init__(self, common: list[bytes], counts: np.ndarray, keys: np.ndarray, logs: np.ndarray):
        self.common, self.network = common, WindowNetwork(counts)
        self.class_logs, self.words = np.log(np.maximum(counts, 1)), WordCounts(keys, logs)

    def vocabulary(self) -> Vocabulary:
        return Vocabulary({w: i for i, w in enumerate(self.common)})

    def score(self, vocabulary: Vocabulary, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of words and summed log-probability of each text."""
        split = [split_words(t) for t in texts]
        classes, sizes = read_classes(vocabulary, split)
        log = np.concatenate([np.zeros(0), *(self.network.log_chance(near, word) for near, word in windows(classes))])
        log += np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), dtype=np.float64, count=len(log))
        log -= self.class_logs[classes[classes != EDGE]]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        return sizes, np.bincount(owner, log, minlength=len(sizes))


def _word_counts(texts: pa.Array) -> pa.Array:
    """Counts of a whole batch of texts, on its first row."""
    counts: dict[bytes, int] = {}
    for text in texts:
        for w in split_words(text.as_py()):
            counts[w] = counts.get(w, 0) + 1
    rows = [[{"word": w, "n": n} for w, n in counts.items()]] + [[]] * (len(texts) - 1)
    return pa.array(rows[: len(texts)], pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())])))


def _word_keys(words: pa.Array) -> pa.Array:
    return pa.array([word_key(w) for w in words.to_pylist()], pa.int64())


def fit(docs: DataFrame) -> LanguageModel:
    """Count, then train on, the texts of all ``docs``."""
    spark, path = docs.sparkSession, f"{new_run_dir(docs.sparkSession, 'word-counts')}/counts"
    counts = docs.select(F.explode(F.arrow_udf(_word_counts, "array<struct<word:binary,n:long>>")("text")).alias("c")).groupBy("c.word").agg(F.sum("c.n").alias("n"))
    counts.write.parquet(path)
    counts = spark.read.parquet(path)
    common = [(bytes(r.word), r.n) for r in counts.orderBy(F.desc("n"), "word").limit(COMMON).collect()]
    start = np.zeros(CLASSES)
    for r in counts.groupBy((F.crc32(F.expr("substring(word, -3)")) % ENDINGS).alias("ending")).agg(F.sum("n").alias("n")).collect():
        start[COMMON + r.ending] = r.n
    for k, (word, n) in enumerate(common):
        start[k] = n
        start[Vocabulary()[word]] -= n
    listed = counts.where("n > 1").select(F.arrow_udf(_word_keys, "long")("word").alias("key"), F.log("n").cast("float").alias("log")).toArrow()
    keys, logs = (listed[name].to_numpy() for name in ("key", "log"))
    order = keys.argsort()
    model = LanguageModel([w for w, _ in common], start, keys[order], logs[order])
    classes_of_common = dict(model.vocabulary())

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, vocabulary, seen = WindowNetwork(start), Vocabulary(classes_of_common), 0
        for batch in batches:
            for part in chunks([t or "" for t in batch["text"].to_pylist()], CHUNK_CHARS):
                classes, sizes = read_classes(vocabulary, [split_words(t) for t in part])
                seen += int(sizes.sum())
                for near, word in windows(classes):
                    network.train(near, word)
        if seen:
            weighted = network.parameters().astype(np.float64) * seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weighted))), pa.array(weighted), pa.array(np.full(len(weighted), seen))], names=["at", "x", "seen"])

    trained = docs.select("text").mapInArrow(train, "at long, x double, seen long")
    mean = trained.groupBy("at").agg((F.sum("x") / F.sum("seen")).alias("x")).toPandas().sort_values("at")
    if len(mean):
        model.network.load(mean["x"].to_numpy())
    return model


def score(spark: SparkSession, model: LanguageModel, text: Column | str) -> Column:
    """``n_words`` and ``log_likelihood`` of a text column, as a struct."""
    shared = spark.sparkContext.broadcast(model)
    kept: list[Vocabulary] = []

    @F.arrow_udf("struct<n_words:long,log_likelihood:double>")
    def run(texts: pa.Array) -> pa.Array:
        if not kept:
            kept.append(shared.value.vocabulary())
        found = [shared.value.score(kept[0], part) for part in chunks([t or "" for t in texts.to_pylist()], CHUNK_CHARS)]
        columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0) for i in range(2)]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.float64())], names=["n_words", "log_likelihood"])

    return run(text)


def scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed and mean log-probability of every document under a model of the
    corpus itself: unusual text scores low."""
    docs = read_table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", score(spark, fit(docs), "text").alias("s")).select("doc_id", "s.*")
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))
