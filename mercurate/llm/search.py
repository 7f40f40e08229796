"""Rank all documents for each of a set of text queries.

A document's impact vector has a value for each query word in it: how much the
word counts there, given the document's length. A query's vector has the weight
of each of its words, and a document's score is their inner product. Documents
are taken in buckets in the order of their vectors' lengths. By the
Cauchy-Schwarz inequality no score in a bucket exceeds the product of its
greatest length and the query's, so most buckets are passed over once a query
has good documents. In the others, the values at the query's weightiest words
bound each document's score more closely. Only what is left is scored, in whole
numbers. All bounds are safe: the result is that of scoring every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from mercurate.llm.common import written
from mercurate.llm.words import plain_words
from mercurate.operators.sizing import measured

#: Bytes of query texts that are held at once; more are answered in several blocks.
QUERY_BYTES = 8 << 20
#: Documents of a bucket.
BUCKET = 2048
#: A query's weightiest words, whose values bound a document's score.
FOCUS = 24
#: The share of documents, those with the longest vectors, that give each query its first threshold.
FIRST_SHARE = 0.01


class Query(NamedTuple):
    """Word numbers by falling weight, their weights, and the least score that still counts."""

    id: Any
    words: np.ndarray
    weights: np.ndarray
    threshold: int = 1


def word_weight(documents: int, holders: int) -> int:
    """How much a word tells that ``holders`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def count_query_words(documents: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """One row per document with words: ``id``, ``n_words``, and the ``words`` in ``numbers`` (from 1) with their ``counts``."""
    shared = documents.sparkSession.sparkContext.broadcast(numbers)
    id_type = documents.schema[id_col].dataType

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"]:
                words = plain_words(text.as_py())
                sizes.append(len(words))
                found.append(list(filter(None, map(number, words))))
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            keys, counts = np.unique(owner << 32 | np.fromiter(chain.from_iterable(found), np.int64, len(owner)), return_counts=True)
            edges = pa.array(np.searchsorted(keys >> 32, np.arange(len(found) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(edges, pa.array(v.astype(np.int32))) for v in (keys & 0xFFFFFFFF, counts)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), *lists], ["id", "n_words", "words", "counts"])

    schema = StructType([StructField("id", id_type), *StructType.fromDDL("n_words long, words array<int>, counts array<int>")])
    return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(count, schema).where("n_words > 0")


def impact_vectors(counted: DataFrame, weights: np.ndarray, documents: int, words: int) -> DataFrame:
    """``id``, ``words`` and their ``impacts``, and the vector's ``length``, the longest first in each task.

    ``documents`` and ``words`` are the totals of the collection. In lengths, as
    in those of queries, each value counts with the root of its word's weight.
    """
    impact = f"1000000000L * n div (1000L * n + 8 * (10 + 90 * n_words * {documents}L div {words}L))"
    impacts = counted.select("id", "words", F.expr(f"transform(counts, n -> {impact})").alias("impacts"))
    shared = counted.sparkSession.sparkContext.broadcast(weights)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges, words, values = _vectors(batch)
            squares = np.concatenate(([0], np.cumsum(shared.value[words] * values.astype(float) ** 2)))
            yield batch.append_column("length", pa.array(np.sqrt(squares[edges[1:]] - squares[edges[:-1]])))

    schema = StructType([*impacts.schema, *StructType.fromDDL("length double")])
    return impacts.where(F.size("words") > 0).mapInArrow(measure, schema).sortWithinPartitions(F.desc("length"))


def _vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Borders of the documents, word numbers and impacts of a batch."""
    words, impacts = batch["words"], batch["impacts"]
    edges = words.offsets.to_numpy()
    return edges - edges[0], words.flatten().to_numpy(), impacts.flatten().to_numpy()


class Bucket:
    """Vectors of about the same length, also filed by word."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: int):
        self.edges, self.words, self.impacts = _vectors(batch)
        self.lengths, self.ids = batch["length"].to_numpy(), batch["id"]
        self.longest = self.lengths.max()
        self.by_word = np.argsort(self.words, kind="stable")
        self.starts = np.searchsorted(self.words[self.by_word], np.arange(vocabulary + 2))
        self.owners = np.repeat(np.arange(len(batch)), np.diff(self.edges))[self.by_word]

    def scores(self, query: Query, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents that reach the query's threshold, and their scores.

        ``row`` holds a zero for every word number, and does so again on return.
        """
        total, none = query.weights.sum(), np.empty(0, np.int64)
        if math.sqrt(total) * self.longest * (1 + 1e-9) < query.threshold:
            return none, none
        known, squares = np.zeros(len(self.lengths)), np.zeros(len(self.lengths))
        for word, weight in zip(query.words[:FOCUS].tolist(), query.weights[:FOCUS].tolist()):
            at = slice(self.starts[word], self.starts[word + 1])
            impacts = self.impacts[self.by_word[at]].astype(float)
            known[self.owners[at]] += weight * impacts
            squares[self.owners[at]] += weight * impacts**2
        rest = np.sqrt(np.maximum(self.lengths**2 * (1 + 1e-9) - squares, 0) * (total - query.weights[:FOCUS].sum()))
        near = np.flatnonzero((known + rest) * (1 + 1e-9) >= query.threshold)
        if not len(near):
            return none, none
        sizes = self.edges[near + 1] - self.edges[near]
        starts = np.cumsum(sizes) - sizes
        flat = np.arange(sizes.sum()) + np.repeat(self.edges[near] - starts, sizes)
        row[query.words] = query.weights
        scores = np.add.reduceat(row[self.words[flat]] * self.impacts[flat], starts)
        row[query.words] = 0
        good = scores >= query.threshold
        return near[good], scores[good]


def best_documents(vectors: DataFrame, queries: list[Query], top: int, vocabulary: int, query_type: DataType) -> DataFrame:
    """For each task, up to ``top`` documents of every query that reach its threshold: ``query``, ``id``, ``score``."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)
    id_type = vectors.schema["id"].dataType

    def order(found: tuple[int, Any]) -> tuple:
        score, document = found
        return -score, document is None, document

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = np.zeros(vocabulary + 1, np.int64)
        asked, best = list(shared.value), [[] for _ in shared.value]
        for batch in batches:
            for first in range(0, len(batch), BUCKET):
                bucket = Bucket(batch.slice(first, BUCKET), vocabulary)
                for k, query in enumerate(asked):
                    near, scores = bucket.scores(query, row)
                    if len(near) > top:
                        least = np.partition(scores, len(scores) - top)[len(scores) - top]
                        near, scores = near[scores >= least], scores[scores >= least]
                    if len(near):
                        best[k] = sorted([*best[k], *zip(scores.tolist(), bucket.ids.take(pa.array(near)).to_pylist())], key=order)[:top]
                        if len(best[k]) == top:
                            asked[k] = query._replace(threshold=max(query.threshold, best[k][-1][0]))
        found = [(query.id, document, score) for query, rows in zip(asked, best) for score, document in rows]
        kinds = (to_arrow_type(query_type), to_arrow_type(id_type), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*found) if found else ([], [], []), kinds)], ["query", "id", "score"])

    return vectors.mapInArrow(search, StructType([StructField("query", query_type), StructField("id", id_type), StructField("score", LongType())]))


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(documents: DataFrame, queries: DataFrame, top: int = 10, query_id: str = "item_id", query_text: str = "text",
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``top`` documents of each query: ``query``, ``rank`` (from 1), ``id`` and ``score`` (above 0).

    Equal scores rank by id, missing ids last; repeated documents each have a
    rank. Texts that share a query id are one query, in which a word counts
    once. Queries without a word that any document has give no rows, nor do null
    and empty texts. Queries come in blocks of about ``QUERY_BYTES``; for each
    block the documents are read once, and only what they hold of the block's
    words is kept.
    """
    asked = queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("text"))
    query_type = asked.schema["query"].dataType
    blocks = measured(asked)[1] // QUERY_BYTES + 1
    block = F.pmod(F.xxhash64("query"), F.lit(blocks))
    results = [_search_block(documents, asked.where(block == b), top, query_type, id_col, text_col) for b in range(blocks)]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select("query", F.col("rank").cast(IntegerType()).alias("rank"), "id", "score")


def _search_block(documents: DataFrame, block: DataFrame, top: int, query_type: DataType, id_col: str, text_col: str) -> DataFrame:
    texts: dict[Any, set[bytes]] = {}
    for query, text in block.toLocalIterator():
        texts.setdefault(query, set()).update(plain_words(text))
    numbers = {word: n for n, word in enumerate(sorted(set().union(*texts.values())), 1)}
    counted = written(count_query_words(documents, numbers, id_col, text_col), "query_words")
    size, words = counted.agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(1))).first()
    weights = np.zeros(len(numbers) + 1, np.int64)
    for word, holders in counted.select(F.explode("words").alias("word")).groupBy("word").count().toLocalIterator():
        weights[word] = word_weight(size, holders)
    asked = []
    for query, own in texts.items():
        own = np.array(sorted((numbers[w] for w in own), key=lambda n: (-weights[n], n)), np.int64)
        asked.append(Query(query, own[weights[own] > 0], weights[own[weights[own] > 0]]))
    asked = [query for query in asked if len(query.words)]
    vectors = written(impact_vectors(counted, weights, size, words), "impacts")
    border = vectors.agg(F.percentile_approx("length", 1 - FIRST_SHARE)).first()[0] or 0.0
    first = written(_ranked(best_documents(vectors.where(F.col("length") >= border), asked, top, len(numbers), query_type), top), "longest")
    reached = {r["query"]: r["score"] for r in first.where(F.col("rank") == top).toLocalIterator()}
    asked = [query._replace(threshold=reached.get(query.id, 1)) for query in asked]
    others = best_documents(vectors.where(F.col("length") < border), asked, top, len(numbers), query_type)
    return written(_ranked(first.drop("rank").unionByName(others), top), "ranked")
