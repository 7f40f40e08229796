"""Score documents by cross-entropy difference between two n-gram models.

A target model is fitted on documents known to be wanted, a background model on
all documents. Both read texts as bytes, so they share one vocabulary of 256
tokens, and both predict a byte from the four before it. The mean difference of
their losses per token tells how much more a document resembles the target than
the whole collection: the lower, the more wanted. A document's own counts are
taken out of both models before it is scored. Otherwise the target model would
know the wanted documents by heart, and score them by whether they were chosen
and not by what they are like.

Counts are taken once per chunk of documents, summed over the whole table by
joins and grouped sums, and brought back to the chunks that have the n-gram, so
no task ever holds a whole model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from mercurate.llm.common import chunk_number, chunked, stored_chunks, written

#: Tokens that predict the next one.
CONTEXT = 4
#: Pseudo-count of every continuation of a context.
SMOOTHING = 0.05
#: Bytes of text whose n-grams are taken at once.
PIECE = 1 << 20


def ngrams(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The n-gram ending at every byte of some texts, as a number; ``edges`` are the texts' borders in ``data``.

    Bytes before a text's start count as zero.
    """
    codes = data.astype(np.int64)
    since = np.arange(len(data)) - np.repeat(edges[:-1], np.diff(edges))
    for back in range(1, CONTEXT + 1):
        before = np.zeros(len(data), np.int64)
        before[back:] = data[:-back]
        before[since < back] = 0
        codes |= before << (8 * back)
    return codes


def _pieces(edges: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``PIECE`` bytes, or one text."""
    first = 0
    while first < len(edges) - 1:
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + PIECE, side="right")) - 1)
        yield first, last
        first = last


def _merged(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the rows of ``counts`` that belong to equal codes."""
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    starts = np.flatnonzero(np.concatenate((np.ones(min(len(codes), 1), bool), codes[1:] != codes[:-1])))
    return codes[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _count_chunks(batches: Iterable[pa.RecordBatch], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """One row per chunk: its document ids, text sizes and packed texts, and its n-grams with both models' counts."""
    for batch in chunked(batches, "text"):
        texts = [(t.as_py() or "").encode() for t in batch["text"]]
        wanted = batch["wanted"].to_numpy(zero_copy_only=False)
        edges = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        codes, counts = np.empty(0, np.int64), np.empty((0, 2), np.int64)
        for first, last in _pieces(edges):
            found = ngrams(data[edges[first]:edges[last]], edges[first:last + 1] - edges[first])
            target = np.repeat(wanted[first:last], np.diff(edges[first:last + 1]))
            for part, column in ((found, 0), (found[target], 1)):
                new, n = np.unique(part, return_counts=True)
                added = np.zeros((len(new), 2), np.int64)
                added[:, column] = n
                codes, counts = _merged(np.concatenate((codes, new)), np.concatenate((counts, added)))
        yield pa.RecordBatch.from_arrays([
            pa.array([chunk_number()], pa.int64()), pa.array([batch["id"].to_pylist()], pa.list_(kind)),
            pa.array([np.diff(edges)], pa.list_(pa.int64())), pa.array([zstandard.compress(joined)], pa.binary()),
            pa.array([codes], pa.list_(pa.int64())), pa.array([counts[:, 0]], pa.list_(pa.int64())),
            pa.array([counts[:, 1]], pa.list_(pa.int64())), pa.array([wanted], pa.list_(pa.bool_())),
        ], ["chunk", "ids", "sizes", "texts", "ngrams", "background", "target", "wanted"])


def _score_chunks(batches: Iterable[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
    """Losses of each document of a chunk, from the counts of the chunk's n-grams in all other documents.

    ``scale`` brings background counts to the size of the target's.
    """
    bits = 8 * (CONTEXT + 1)
    for batch in batches:
        for row in range(batch.num_rows):
            part = {n: batch[n][row] for n in batch.schema.names}
            edges = np.concatenate(([0], np.cumsum(part["sizes"].values.to_numpy(), dtype=np.int64)))
            data = np.frombuffer(zstandard.decompress(part["texts"].as_py()), np.uint8)
            wanted, model = part["wanted"].values.to_numpy(zero_copy_only=False), part["model"].values
            known = model.field("ngram").to_numpy() if model is not None else np.empty(0, np.int64)
            order = np.argsort(known)
            known, sums = known[order], np.zeros((len(edges) - 1, 2))
            for first, last in _pieces(edges):
                found = ngrams(data[edges[first]:edges[last]], edges[first:last + 1] - edges[first])
                if not len(found):
                    continue
                owner = np.repeat(np.arange(last - first), np.diff(edges[first:last + 1]))
                own, times = np.unique(owner << bits | found, return_counts=True)
                starts = np.flatnonzero(np.diff(own >> 8, prepend=-1))
                after_context = np.repeat(np.add.reduceat(times, starts), np.diff(starts, append=len(own)))
                owner, place = own >> bits, order[np.searchsorted(known, own & (1 << bits) - 1)]
                for column, (name, factor, counted) in enumerate((("target", 1.0, wanted[first:last][owner]), ("background", scale, 1))):
                    others = (model.field(name).to_numpy()[place] - times * counted) * factor
                    all_others = (model.field(f"all_{name}").to_numpy()[place] - after_context * counted) * factor
                    loss = -np.log2((others + SMOOTHING) / (all_others + 256 * SMOOTHING))
                    sums[first:last, column] = np.bincount(owner, loss * times, last - first)
            yield pa.RecordBatch.from_arrays(
                [part["ids"].values, pa.array(np.diff(edges)), pa.array(sums[:, 0]), pa.array(sums[:, 1])],
                ["id", "n_tokens", "target_bits", "background_bits"])


def cross_entropy_difference(documents: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``difference``.

    Losses are bits per token, given all other documents. ``target_ids`` names the wanted documents in its
    column ``id_col``. The background counts are scaled to the target's total,
    so that smoothing weighs equally in both models. Texts that are null or
    empty have no tokens and null losses. Without target documents every byte
    is equally likely to the target model. Repeated rows each get a row and
    count as often as they occur.
    """
    kind = documents.schema[id_col].dataType
    arrow_kind = to_arrow_type(kind)
    wanted = written(target_ids.select(F.col(id_col).alias("id")).where("id is not null").distinct().withColumn("wanted", F.lit(True)), "wanted")
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(wanted, "id", "left").withColumn(
        "wanted", F.coalesce("wanted", F.lit(False)))
    chunks = stored_chunks(rows.mapInArrow(
        lambda batches: _count_chunks(batches, arrow_kind),
        f"chunk long, ids array<{kind.simpleString()}>, sizes array<long>, texts binary, ngrams array<long>, background array<long>, target array<long>, wanted array<boolean>"))
    counts = chunks.select("chunk", F.explode(F.arrays_zip("ngrams", "background", "target")).alias("n")).select(
        "chunk", F.col("n.ngrams").alias("ngram"), "n.background", "n.target")
    sums = written(counts.groupBy("ngram").agg(F.sum("background").alias("background"), F.sum("target").alias("target")), "ngrams")
    total = sums.agg(F.sum("background").alias("background"), F.sum("target").alias("target")).first()
    scale = (total["target"] or 0) / (total["background"] or 1) or 1.0
    contexts = sums.groupBy(F.shiftright("ngram", 8).alias("context")).agg(F.sum("background").alias("all_background"), F.sum("target").alias("all_target"))
    model = written(sums.join(contexts, F.shiftright("ngram", 8) == F.col("context")).drop("context"), "model")
    models = counts.select("chunk", "ngram").join(model, "ngram").groupBy("chunk").agg(
        F.collect_list(F.struct("ngram", "target", "all_target", "background", "all_background")).alias("model"))
    scored = chunks.select("chunk", "ids", "sizes", "texts", "wanted").join(models, "chunk", "left").mapInArrow(
        lambda batches: _score_chunks(batches, scale), f"id {kind.simpleString()}, n_tokens long, target_bits double, background_bits double")
    per_token = [F.when(F.col("n_tokens") > 0, F.col(f"{m}_bits") / F.col("n_tokens")).alias(f"{m}_loss") for m in ("target", "background")]
    return scored.select("id", "n_tokens", *per_token).withColumn("difference", F.col("target_loss") - F.col("background_loss"))

