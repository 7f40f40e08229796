"""Byte-level BPE encoding and decoding of whole document tables.

Most pre-tokens (words with their leading space) repeat, so each distinct one
is encoded once for the whole table. Tasks read documents in chunks and keep,
for each chunk, its distinct words and the order in which its documents use
them. The words are dealt out by hash to the tasks that encode them; their ids
join the chunk again and are put in the documents' order. Only distinct words
and their ids are shuffled, not texts.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from mercurate.llm.common import CHUNK_BYTES, chunk_number, chunked, release_memory, stored_chunks

#: How texts are cut into pre-tokens, each encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Token ids handed to Spark at once.
BATCH_IDS = 1 << 18


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (a line each: base64 token, id). A vocabulary's size is fixed."""
    return {base64.b64decode(token): int(rank) for token, rank in
            (row.value.split() for row in spark.read.text(path).toLocalIterator() if row.value.strip())}


def splitter(pattern: str) -> regex.Pattern:
    """Compile a split pattern so that white space means Unicode's White_Space property."""
    return regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def pack(values: list[bytes]) -> bytes:
    """Compress a list of byte strings."""
    sizes = np.fromiter(map(len, values), np.uint32, len(values))
    return zstandard.compress(np.uint32(len(values)).tobytes() + sizes.tobytes() + b"".join(values))


def unpack(packed: bytes) -> tuple[np.ndarray, bytes]:
    """Sizes and joined bytes of a packed list."""
    raw = zstandard.decompress(packed)
    end = 4 + 4 * int(np.frombuffer(raw, np.uint32, 1)[0])
    return np.frombuffer(raw[4:end], np.uint32), raw[end:]


def _chunks(documents: DataFrame, id_col: str, text_col: str, pattern: str, shares: int, chunk_bytes: int) -> DataFrame:
    """One row per chunk of documents: their ids, word counts and word numbers, and the distinct words by share."""
    kind = documents.schema[id_col].dataType
    names = ["chunk", "ids", "sizes", "order", "words"]

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = splitter(pattern).findall
        for batch in chunked(batches, "text", chunk_bytes):
            numbers, used = _Numbers(), []
            for text in batch["text"]:
                used.append(np.fromiter(map(numbers.__getitem__, find(text.as_py() or "")), np.uint32))
            words = [w.encode() for w in numbers]
            share = np.fromiter((zlib.crc32(w) % shares for w in words), np.int64, len(words))
            order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
            order = order[np.argsort(share[order], kind="stable")]
            place = np.empty(len(words), np.uint32)
            place[order] = np.arange(len(words), dtype=np.uint32)
            by_share: dict[int, list[bytes]] = {}
            for s, i in zip(share[order].tolist(), order.tolist()):
                by_share.setdefault(s, []).append(words[i])
            codes = place[np.concatenate(used)] if len(used) else place
            planes = np.ascontiguousarray(codes.view(np.uint8).reshape(-1, 4).T).tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array([chunk_number()], pa.int64()),
                pa.array([batch["id"].to_pylist()], pa.list_(to_arrow_type(kind))),
                pa.array([[len(u) for u in used]], pa.list_(pa.int32())),
                pa.array([zstandard.compress(planes)], pa.binary()),
                pa.array([[{"share": s, "packed": pack(w)} for s, w in by_share.items()]],
                         pa.list_(pa.struct([("share", pa.int32()), ("packed", pa.binary())]))),
            ], names)

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(split, f"chunk long, ids array<{kind.simpleString()}>, sizes array<int>, order binary, "
                                  "words array<struct<share:int,packed:binary>>")


def encode(documents: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN,
           id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per document: ``id`` and ``tokens``, its token ids in order.

    Null and empty texts have no tokens; special tokens are never made.
    Repeated rows are encoded each, in whatever order. Every single byte must
    be in ``ranks``. Texts are packed into chunks of about ``chunk_bytes``:
    smaller ones need less memory, but move common words more often.
    """
    spark = documents.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = documents.schema[id_col].dataType
    chunks = stored_chunks(_chunks(documents, id_col, text_col, pattern, shares, chunk_bytes))
    shared = spark.sparkContext.broadcast(ranks)

    def encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=shared.value, special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            done = []
            for packed in batch["packed"].to_pylist():
                sizes, joined = unpack(packed)
                ends, found = np.cumsum(sizes).tolist(), []
                for start, end in zip([0, *ends], ends):
                    word = joined[start:end]
                    if (ids := known.get(word)) is None:
                        ids = known[word] = np.array(whole.encode_ordinary(word.decode()), np.uint32).tobytes()
                    found.append(ids)
                done.append(pack(found))
            yield pa.RecordBatch.from_arrays([batch["chunk"], batch["share"], pa.array(done, pa.binary())], ["chunk", "share", "packed"])
        known.clear()
        release_memory()

    words = chunks.select("chunk", F.explode("words").alias("w")).select("chunk", "w.share", "w.packed")
    encoded = words.repartition(shares, "share").mapInArrow(encode_words, "chunk long, share int, packed binary")
    ids = encoded.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("share", "packed"))).alias("encoded"))

    def reassemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = {n: batch[n][row] for n in batch.schema.names}
                lists = [unpack(e["packed"]) for e in part["encoded"].as_py() or []]
                sizes = np.concatenate([s for s, _ in lists] or [np.empty(0, np.uint32)]).astype(np.int64) // 4
                tokens = np.frombuffer(b"".join(b for _, b in lists), np.uint32)
                starts = np.cumsum(sizes) - sizes
                planes = np.frombuffer(zstandard.decompress(part["order"].as_py()), np.uint8).reshape(4, -1)
                order = np.ascontiguousarray(planes.T).view(np.uint32).ravel()
                edges = np.concatenate(([0], np.cumsum(part["sizes"].values.to_numpy(), dtype=np.int64)))
                first, n_tokens = 0, np.concatenate(([0], np.cumsum(sizes[order])))
                while first < len(edges) - 1:
                    limit = n_tokens[edges[first]] + BATCH_IDS
                    last = max(first + 1, int(np.searchsorted(n_tokens[edges], limit, side="right")) - 1)
                    used = order[edges[first]:edges[last]]
                    bounds = n_tokens[edges[first:last + 1]] - n_tokens[edges[first]]
                    into = np.arange(bounds[-1]) - np.repeat(np.cumsum(sizes[used]) - sizes[used], sizes[used])
                    flat = tokens[np.repeat(starts[used], sizes[used]) + into]
                    yield pa.RecordBatch.from_arrays([
                        part["ids"].values.slice(first, last - first),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat.astype(np.int32)))], ["id", "tokens"])
                    first = last
        release_memory()

    return chunks.drop("words").join(ids, "chunk", "left").mapInArrow(reassemble, f"id {kind.simpleString()}, tokens array<int>")


def decoded(tokens: str, ranks: dict[bytes, int], spark: SparkSession) -> F.Column:
    """The bytes that the token ids in column ``tokens`` stand for."""
    by_id = np.full(max(ranks.values(), default=-1) + 1, b"", object)
    for token, rank in ranks.items():
        by_id[rank] = token
    shared = spark.sparkContext.broadcast(by_id)

    @F.arrow_udf("binary")
    def join_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([b"".join(shared.value[row.values.to_numpy()].tolist()) if row.is_valid else None for row in batch], pa.binary())

    return join_bytes(tokens)
