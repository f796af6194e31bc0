"""Token counts without encoding.

Most words of a text are a single token. The vocabulary's own merges prove which
strings those are, once per worker; matching words are counted directly and
only the rest is merged. Null counts like empty text: no tokens.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.bpe import Tokenizer, WordBpe, chunks
from txnlake.session import read_table

def count_texts(model: WordBpe, texts: list[str]) -> np.ndarray:
    """Tokens of each text."""
    whole, counts = model.whole_words, []
    for part in chunks(texts):
        split = [model.words(t) for t in part]
        rest = [[w for w in words if w not in whole] for words in split]
        first, last = model.look_up(list(chain.from_iterable(rest)))
        merged = np.concatenate([[0], np.cumsum(last - first)])
        ends = np.cumsum([0, *map(len, rest)])
        counts.append(np.array([*map(len, split)]) - np.diff(ends) + np.diff(merged[ends]))
    return np.concatenate(counts) if counts else np.zeros(0, dtype=np.int64)


def count_tokens(tokenizer: Tokenizer, text: Column | str) -> Column:
    """Number of tokens of a text column, 0 for null."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(count_texts(tokenizer.model(), [t or "" for t in texts.to_pylist()]), pa.int64())

    return count(text)


def token_budget(docs: DataFrame, tokenizer: Tokenizer, limit: int = 2048) -> DataFrame:
    """Per document: text bytes, tokens, and whether it exceeds ``limit``."""
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(tokenizer, "text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def token_budget_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, to size training runs and find texts
    longer than the context window."""
    return token_budget(read_table(spark, tables_dir, "documents"), Tokenizer(spark))
