"""Global row positions and fixed-size write batches without a single-task window.

A ``row_number()`` over an unpartitioned window sends every row to one task.
Instead the rows are range-partitioned and sorted by the order columns, each
partition counts its rows, and a running sum over those counts (one number
per partition, never per row) gives each partition its starting offset. A
row's position is its partition's offset plus its index inside the
partition, which ``monotonically_increasing_id`` carries in its low 33 bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercurate.operators.sizing import materialize

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order_by: Sequence[Column], out: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order_by``.

    Rows equal in every order column get distinct, adjacent positions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = materialize(
        ranged.withColumn("__mid", F.monotonically_increasing_id()).select(
            "*",
            F.shiftright(F.col("__mid"), 33).alias("__part"),
            F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)).alias("__idx"),
        )
    )
    counts = sorted((r["__part"], r["__n"]) for r in tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n")).collect())
    starts, running = [], 0
    for part, n in counts:
        starts.append((part, running))
        running += n
    offsets = df.sparkSession.createDataFrame(starts or [(0, 0)], "__part long, __off long")
    return tagged.join(F.broadcast(offsets), "__part").select(
        *df.columns, (F.col("__off") + F.col("__idx")).alias(out)
    )


def batch_rows(df: DataFrame, size: int, order_by: Sequence[Column]) -> DataFrame:
    """Number rows by ``order_by`` and cut them into batches of ``size``.

    Adds ``batch_no`` (bigint) and ``slot`` (int, position inside the batch);
    every batch is full except possibly the last.
    """
    numbered = number_rows(df, order_by, "__pos")
    return numbered.select(
        *df.columns,
        F.floor(F.col("__pos") / F.lit(size)).cast("bigint").alias("batch_no"),
        (F.col("__pos") % F.lit(size)).cast("int").alias("slot"),
    )
