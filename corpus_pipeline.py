"""From raw documents to training tokens, in stages that each filter or change the whole table.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and
returns what it keeps, with the columns it got; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurate.llm.byte_bpe import decoded, encode, read_ranks
from mercurate.llm.common import bound_batches, table, written
from mercurate.llm.decontaminate import remove_contamination
from mercurate.llm.language import in_known_languages
from mercurate.llm.personal_data import remove_personal_data
from mercurate.llm.simhash import one_per_group


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    bound_batches(spark)
    return in_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    bound_batches(spark)
    return one_per_group(docs, shingle_words=4, max_distance=4)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items, and drop documents that consist of them."""
    bound_batches(spark)
    return remove_contamination(docs, table(spark, sf_dir, "benchmark"), window=10)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a placeholder for personal data and for terms that disclose it."""
    bound_batches(spark)
    return remove_personal_data(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text; ``text`` is what its tokens decode to."""
    bound_batches(spark)
    ranks = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = written(encode(docs, ranks, chunk_bytes=5 << 20), "tokens")
    return encoded.select(F.col("id").alias("doc_id"), "tokens", decoded("tokens", ranks, spark).cast("string").alias("text"))


STAGES = [
    ("known languages", known_languages),
    ("near-duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("personal data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each reading what the one before has written."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
