"""Prepare a corpus for language-model training, stage by stage.

Each stage takes all documents that the one before it kept, and its result is
written before the next one reads it. All stages but the last return documents
with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.bpe import Tokenizer
from txnlake.llm.decontaminate import drop_contaminated
from txnlake.llm.language_id import keep_identified
from txnlake.llm.near_duplicates import drop_near_duplicates
from txnlake.session import new_run_dir, read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the texts by the token ids to train on."""
    tokenizer = Tokenizer(spark)
    encoded = docs.select("doc_id", "lang", "source", tokenizer.encode("text").alias("token_ids"))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last result."""
    folder, docs = new_run_dir(spark, "corpus-pipeline"), read_table(spark, tables_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage={k}")
        docs = spark.read.parquet(f"{folder}/stage={k}")
    return docs
