"""Size checks that guard broadcast joins, and lineage cuts.

A side is broadcast only after its size in bytes is measured, by one aggregate
that Spark reduces in every task, and found to be within the session's
``spark.sql.autoBroadcastJoinThreshold``. Beyond it the caller falls back to a
shuffle join.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fallback broadcast threshold when the session does not set one (Spark's default).
DEFAULT_THRESHOLD_BYTES = 10 * 1024 * 1024

#: ``None`` asks :func:`broadcast_if_bounded` to compare sizes with the session's threshold.
DEFAULT_BROADCAST_ROWS: int | None = None

_UNITS = {"": 1, "b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}


def _bytes(text: str) -> int:
    m = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]*)\s*", text)
    if not m:
        return DEFAULT_THRESHOLD_BYTES
    return int(m.group(1)) * _UNITS.get(m.group(2).lower(), 1)


def _width(dtype: T.DataType) -> int:
    """Bytes per value of a type of fixed width, else 0."""
    if isinstance(dtype, (T.StringType, T.BinaryType, T.StructType, T.ArrayType, T.MapType)):
        return 0
    return 16 if isinstance(dtype, T.DecimalType) else 8


def broadcast_threshold(spark: SparkSession) -> int:
    """The session's limit for broadcast tables in bytes (0 or less if broadcasts are off)."""
    return _bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", str(DEFAULT_THRESHOLD_BYTES)))


def measured(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and their size in bytes, long texts included."""
    fixed = F.lit(16 + sum(_width(f.dataType) or 4 for f in df.schema.fields)).cast("long")
    texts = [F.coalesce(F.octet_length(F.col(f"`{f.name}`").cast("string")), F.lit(0)) for f in df.schema.fields if not _width(f.dataType)]
    row = df.agg(F.count(F.lit(1)), F.sum(sum(texts, fixed))).first()
    return row[0], row[1] or 0


def broadcast_if_bounded(df: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Return ``(df with a broadcast hint, True)`` if it is measured to be small.

    Otherwise ``(df, False)``: the join planner then shuffles both sides.
    ``max_rows=None`` compares the size with the session's threshold, a number
    compares the rows with it, and ``0`` never broadcasts. Callers should
    materialise an expensive ``df`` first so that it is not computed twice.
    """
    threshold = broadcast_threshold(df.sparkSession)
    if max_rows == 0 or (max_rows is None and threshold <= 0):
        return df, False
    rows, size = measured(df)
    if size <= threshold if max_rows is None else rows <= max_rows:
        return F.broadcast(df), True
    return df, False


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` as parquet under the session's checkpoint folder.

    The folder is ``spark.checkpoint.dir`` (shared storage on a cluster), so
    the data survives the loss of the executors that computed it; reading
    it back starts a fresh plan with file statistics for the optimizer.
    """
    from mercurate.session import scratch_path

    spark = df.sparkSession
    path = scratch_path(spark, "cut")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
