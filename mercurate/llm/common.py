"""Shared pieces of the text operators: Arrow task functions and written intermediate tables."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from mercurate.session import scratch_path

#: Text bytes a task function gets at once; a longer single text comes alone.
SLICE_BYTES = 4 << 20
#: Text bytes of a chunk of documents. Larger chunks repeat fewer words, smaller ones need less memory.
CHUNK_BYTES = 8 << 20
#: Words of a sequence by which texts are compared.
SEQUENCE = 4
#: Multipliers that put a text's sequences in as many random orders. The chance that two texts have the same first one is the share of sequences they have in common.
ORDERS = np.random.RandomState(7).randint(1, 1 << 62, 16, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def release_memory() -> None:
    """Return freed memory to the system.

    Spark uses a Python process for many tasks, and each would otherwise hold
    what its largest task took, beside the memory of the JVM.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim is not None:
        trim(0)


def text_function(start: Callable[[], Callable[[list], list | pa.Array]], returns: str) -> Callable[..., Column]:
    """A column function over texts that runs in Python tasks.

    ``start`` runs once per task, so it can load tables and hold caches; what it
    returns turns a list of values (texts, or tuples of the arguments when there
    are several) into one of results. It gets slices of bounded size.
    """
    kind = to_arrow_type(StructType.fromDDL(f"value {returns}")[0].dataType)

    def evaluate(batches: Iterator) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            columns = [batch] if isinstance(batch, pa.Array) else batch
            parts = []
            for first, end in _slices(columns[0]):
                values = [c.slice(first, end - first).to_pylist() for c in columns]
                done = work(values[0] if len(values) == 1 else list(zip(*values)))
                parts.append(done.cast(kind) if isinstance(done, pa.Array) else pa.array(done, kind))
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)
        release_memory()

    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return evaluate(batches)

    def several(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return evaluate(batches)

    return lambda *columns: F.arrow_udf(one if len(columns) == 1 else several, returns)(*columns)


def _slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into ranges of about ``limit`` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return ((a, b) for a, b in zip(edges, edges[1:]) if b > a)


def chunked(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches to chunks of about ``limit`` bytes of text in ``column``."""
    for batch in batches:
        for first, end in _slices(batch[column], limit):
            yield batch.slice(first, end - first)
    release_memory()


def sketch(words: list[str], numbers: dict[str, int]) -> np.ndarray:
    """The first of a text's word sequences in each of ``ORDERS``; ``numbers`` holds the words met so far."""
    for word in words:
        if word not in numbers:
            numbers[word] = xxhash.xxh64_intdigest(word.encode())
    found = np.array([numbers[w] for w in words] or [0], np.uint64)
    sequences = np.zeros(max(len(found) - SEQUENCE + 1, 1), np.uint64)
    for i in range(min(SEQUENCE, len(found))):
        sequences = sequences * np.uint64(0x9E3779B97F4A7C15) + found[i:i + len(sequences)]
    sequences ^= sequences >> np.uint64(31)
    return (np.array([(sequences * order).min() for order in ORDERS]) >> np.uint64(1)).astype(np.int64)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as compact parquet in the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and the
    planner knows the table's size when it chooses between join strategies.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_chunks(chunks: DataFrame) -> DataFrame:
    """Write rows of packed documents once, filed by their column ``chunk``.

    A join on ``chunk`` then reads them where they lie: only what joins them is
    shuffled.
    """
    spark = chunks.sparkSession
    name, path = f"chunks_{uuid.uuid4().hex}", scratch_path(spark, "chunks")
    chunks.write.format("parquet").option("path", path).option("compression", "zstd").bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "chunk").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the name only: the files are read by path
    return stored


def chunk_number() -> int:
    """A new number for a chunk."""
    return uuid.uuid4().int >> 65


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand rows to Python tasks in batches of ``CHUNK_BYTES`` at most.

    Texts are long, and Spark's own limit would hold several times as much in
    every task, in the JVM as well as in Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(CHUNK_BYTES))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The parquet table ``name`` in folder ``root``, ready for Python tasks."""
    bound_batches(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def text_key(id_col: str, text_col: str) -> list:
    """Columns that tell texts apart even when ids are missing or repeat."""
    return [F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash")]
