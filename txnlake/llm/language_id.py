"""Language identification by nearest centroid.

A text is the TF-IDF vector of its hashed byte trigrams, over lower-case words
without ASCII punctuation or digits. Each language has several centroids, found
by clustering sample texts; the nearest by cosine gives the language. A text is
rejected if its cosine is far below what sample texts of that language and of
similar length reach among the others, unless it is too short to tell. Longer
texts come closer to their centroids, so beginnings of the samples show what to
expect at each length; a few odd samples do not matter.

Texts that are null or have no letter are ``und`` with score 0 and rejected.
Ties go to the language that sorts first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.session import read_table

UNKNOWN = "und"
SLOTS = 8_192
SAMPLE = 400  # texts per language that the centroids are fitted on
CENTROIDS = 4
REJECT = 0.3  # of the cosine that all but ODD of the sample texts reach
ODD = 0.01
LEAST = 5  # different trigrams that a text needs to be judged too far from all
_keep = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def trigram_counts(text: str) -> np.ndarray:
    words = text.lower().encode("utf-8", "surrogatepass").translate(_keep).split()
    line = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8).astype(np.uint32)
    slots = (line[:-2] * np.uint32(0x9E3779B1) + line[1:-1] * np.uint32(0x85EBCA6B) + line[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(19)
    return np.bincount(slots, minlength=SLOTS).astype(np.float32)


class LanguageModel:
    """Centroids of each language and the weights of the trigram slots."""

    def __init__(self, samples: list[tuple[str, str]], centroids: int = CENTROIDS):
        counts = np.array([trigram_counts(text) for _, text in samples], dtype=np.float32).reshape(-1, SLOTS)
        self.weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
        vectors = self._vectors(counts)
        names = np.array([lang for lang, _ in samples], dtype=object)
        self.languages, found = [], []
        for lang in sorted(set(names)):
            own = self._cluster(vectors[names == lang], centroids)
            self.languages += [lang] * len(own)
            found.append(own)
        self.centroids = np.concatenate(found) if found else np.zeros((0, SLOTS), dtype=np.float32)
        self.floors = {lang: self._floor([t for own, t in samples if own == lang], vectors[names == lang], own) for lang, own in zip(sorted(set(names)), found, strict=True)}

    def _vectors(self, counts: np.ndarray) -> np.ndarray:
        v = np.log1p(counts) * self.weights
        return v / np.maximum(np.linalg.norm(v, axis=-1, keepdims=True), 1e-9)

    def _floor(self, texts: list[str], vectors: np.ndarray, centroids: np.ndarray) -> tuple[list[float], list[float]]:
        """Least cosines by length, as the logarithm of the number of different
        trigrams. No text is compared with its own share of a centroid."""
        home = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[home == c].sum(axis=0) for c in range(len(centroids))])
        reached: dict[int, list[float]] = {}
        for text, vector, at in zip(texts, vectors, home, strict=True):
            others = centroids.copy()
            others[at] = sums[at] - vector if (home == at).sum() > 1 else 0
            others[at] /= max(np.linalg.norm(others[at]), 1e-9)
            chars = 20
            while chars < 2 * len(text):
                counts = trigram_counts(text[:chars])
                reached.setdefault(int(np.log2(max(np.count_nonzero(counts), 1))), []).append(float((others @ self._vectors(counts)).max()))
                chars *= 2
        octaves = sorted(reached)
        return [k + 0.5 for k in octaves], [REJECT * float(np.quantile(reached[k], ODD)) for k in octaves]

    @staticmethod
    def _cluster(vectors: np.ndarray, k: int) -> np.ndarray:
        """Spherical k-means, started from texts far apart."""
        chosen = [0]
        while len(chosen) < min(k, len(vectors)):
            chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
        centers = vectors[chosen]
        for _ in range(10):
            near = (vectors @ centers.T).argmax(axis=1)
            centers = np.array([vectors[near == c].mean(axis=0) if (near == c).any() else centers[c] for c in range(len(centers))])
            centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-9)
        return centers.astype(np.float32)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNKNOWN, 0.0, True
        counts = trigram_counts(text)
        cosines = self.centroids @ self._vectors(counts)
        best = int(cosines.argmax())
        lang, size = self.languages[best], np.count_nonzero(counts)
        return lang, float(np.clip(cosines[best], 0, 1)), bool(size >= LEAST and cosines[best] < np.interp(np.log2(size), *self.floors[lang]))


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE) -> LanguageModel:
    """Fit on up to ``per_language`` texts of each language in ``labelled``
    (columns ``text`` and ``lang``), drawn with a fixed seed. Rows without
    either, or without a letter, teach nothing."""
    known = labelled.where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([])
    # About twice as many as needed are drawn where they lie; only those move.
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, 2.0 * per_language / n)])
    drawn = known.select("lang", "text", F.rand(11).alias("_at")).where(F.col("_at") < share[F.col("lang")]).where(F.col("text").rlike(r"\p{L}"))
    first = Window.partitionBy("lang").orderBy("_at")
    sample = drawn.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= per_language)
    return LanguageModel([(r.lang, r.text) for r in sample.orderBy("lang", "_n").collect()])


def identify(spark: SparkSession, model: LanguageModel, text: Column | str) -> Column:
    """``lang``, ``score`` and ``rejected`` of a text column, as a struct."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
        return pa.StructArray.from_arrays(columns, names=["lang", "score", "rejected"])

    return predict(text)


def held_out() -> Column:
    """A quarter of all documents, never used for fitting."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents in a language learned from the others' labels; those that
    are rejected go."""
    model = fit_languages(docs.where(~held_out()))
    found = identify(docs.sparkSession, model, "text")
    return docs.withColumn("_row", F.struct("*")).select("_row", found.alias("found")).where("not found.rejected").select("_row.*")


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with a held-out quarter to measure
    accuracy on."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), identify(spark, model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
