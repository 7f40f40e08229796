"""Structured Streaming versions of the loads: files arrive, tables follow.

Each job reads a landing folder of parquet files as a stream with a
declared schema and a checkpoint folder, in which Spark records the files that
were processed. After a stop it repeats the last batch if that was not recorded
as done; a repeated batch writes the same changes to the same place
(:mod:`mercurate.streaming.changes`), so the tables stay the same.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercurate.functions.render import row_text
from mercurate.operators.filters import require_not_null
from mercurate.operators.sizing import materialize
from mercurate.plans import fees, pl_history
from mercurate.sources.typed import RAW_FEE_SCHEMA, RAW_MANAGER_SCHEMA, RAW_PL_SCHEMA, check_files
from mercurate.streaming.changes import StreamedTable


def read_landing(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A file stream over ``folder``: oldest files first, ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .parquet(folder)
        .withColumn("__file", F.col("_metadata.file_path"))
    )


def _checked(batch: DataFrame, schema: StructType) -> DataFrame:
    """The batch's rows after checking each of its files against ``schema``.

    Only the footers of the batch's own files are read for the check.
    """
    files = [r["__file"] for r in batch.select("__file").distinct().collect()]
    check_files(batch.sparkSession, files, schema)
    return batch.drop("__file")


def _run(query_builder, checkpoint: str, trigger_once: bool) -> None:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _combined(streamed: StreamedTable, reduced: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """Stored rows and waiting changes, reduced as each of them was before; None if there are neither."""
    parts = [part for part in (streamed.stored(), streamed.changes()) if part is not None]
    return reduced(reduce(DataFrame.unionByName, parts)) if parts else None


# --------------------------------------------------------------------------
# P&L history
# --------------------------------------------------------------------------


def newest_pl_rows(streamed: StreamedTable) -> DataFrame | None:
    """The newest raw row of every key that has come in so far."""
    return _combined(streamed, pl_history.latest_pl_rows)


def stored_pl(streamed: StreamedTable, initial_stage: DataFrame) -> DataFrame:
    """The stored P&L table with every micro-batch so far; it may be read while the stream runs."""
    newest = newest_pl_rows(streamed)
    return initial_stage.select(*pl_history.STAGE_PL_COLUMNS) if newest is None else pl_history.upsert_pl(initial_stage, newest)


def stream_pl_history_upsert(spark: SparkSession, landing: str, initial_stage: DataFrame, state: str,
                             trigger_once: bool = True, files_per_batch: int = 16) -> DataFrame:
    """Keep the stored P&L table upserted from raw P&L files as they land.

    A batch is reduced to its newest row per key, and these rows are what is
    kept: the newest row of a key is the newest of its batches' newest rows.
    """
    streamed = StreamedTable(spark, f"{state}/newest_pl_rows")

    def each(batch: DataFrame, batch_id: int) -> None:
        newest = pl_history.latest_pl_rows(_checked(batch, RAW_PL_SCHEMA))
        streamed.add(newest, batch_id, lambda waiting: (newest_pl_rows(streamed), None))

    _run(read_landing(spark, landing, RAW_PL_SCHEMA, files_per_batch).writeStream.foreachBatch(each), f"{state}/checkpoint", trigger_once)
    return stored_pl(streamed, initial_stage)


# --------------------------------------------------------------------------
# Relationship managers
# --------------------------------------------------------------------------


MANAGER_COLUMNS = ["relationship_manager_id", "name", "team", "meta_insert_timestamp"]


def last_manager_rows(rows: DataFrame) -> DataFrame:
    """Per id, the last row by (load time, name, team), NULLs lowest."""
    last = F.max(F.struct("meta_insert_timestamp", "name", "team")).alias("last")
    return rows.groupBy("relationship_manager_id").agg(last).select("relationship_manager_id", "last.*").select(*MANAGER_COLUMNS)


def current_managers(streamed: StreamedTable) -> DataFrame:
    """The current row of every manager so far; it may be read while the stream runs."""
    rows = _combined(streamed, last_manager_rows)
    empty = "relationship_manager_id string, name string, team string, meta_insert_timestamp timestamp_ntz"
    return streamed.spark.createDataFrame([], empty) if rows is None else rows


def stream_manager_changes(spark: SparkSession, landing: str, state: str, trigger_once: bool = True,
                           files_per_batch: int = 16) -> DataFrame:
    """Apply raw manager deliveries, as they land, to a current-state table keyed by id.

    Late rows with an older time never win, whatever batch they come in.
    """
    streamed = StreamedTable(spark, f"{state}/relationship_managers")

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = last_manager_rows(_checked(batch, RAW_MANAGER_SCHEMA))
        streamed.add(rows, batch_id, lambda waiting: (current_managers(streamed), None))

    _run(read_landing(spark, landing, RAW_MANAGER_SCHEMA, files_per_batch).writeStream.foreachBatch(each), f"{state}/checkpoint", trigger_once)
    return current_managers(streamed)


# --------------------------------------------------------------------------
# Validation errors
# --------------------------------------------------------------------------


def stream_validation_errors(spark: SparkSession, landings: dict[str, tuple[str, StructType]], error_table: str,
                             state: str, trigger_once: bool = True, files_per_batch: int = 16) -> DataFrame:
    """Route rejected rows of each raw table's landing folder into the error table.

    One stream per table, each appending through Spark's file sink, whose
    commit log makes every micro-batch land exactly once.
    """
    for name, (folder, schema) in landings.items():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch)).parquet(folder)
        rejected = stream.where(F.col("meta_validation_errors").isNotNull()).select(
            F.lit(name).alias("table_name"), row_text(stream).alias("row_text"), "meta_validation_errors"
        )
        _run(
            rejected.writeStream.format("parquet").option("path", f"{error_table}/table_name={name}"),
            f"{state}/checkpoint_{name}", trigger_once,
        )
    # Each folder is read by itself: Spark then follows its commit log, which leaves out files of killed attempts.
    routed = spark.read.schema("row_text string, meta_validation_errors string")
    found = [routed.parquet(f"{error_table}/table_name={name}").withColumn("table_name", F.lit(name)) for name in landings]
    return reduce(DataFrame.unionByName, found).select("table_name", "row_text", "meta_validation_errors")


# --------------------------------------------------------------------------
# Outlet fee loads
# --------------------------------------------------------------------------


def fee_changes(batch: DataFrame) -> DataFrame:
    """The winning row of each fee key and load day, with its load time and file."""
    rows = require_not_null(batch, [*fees.FEE_KEYS, fees.LOAD_TIME])
    best = F.max(F.struct(fees.LOAD_TIME, "fee_value", "meta_file_name")).alias("best")
    return rows.groupBy(*fees.FEE_KEYS, F.to_date(fees.LOAD_TIME).alias("load_day")).agg(best).select(*fees.FEE_KEYS, "best.*")


def stored_fees(streamed: StreamedTable, dim: DataFrame, initial_stage: DataFrame) -> DataFrame:
    """The stage fee table with every load day so far; it may be read while the stream runs."""
    stored, waiting = streamed.stored(), streamed.changes()
    stage = initial_stage if stored is None else stored
    return stage if waiting is None else fees.apply_replay(stage, materialize(fees.replay_source(waiting, dim)))


def stream_outlet_fee_loads(spark: SparkSession, landing: str, dim: DataFrame, initial_stage: DataFrame,
                            state: str, trigger_once: bool = True) -> DataFrame:
    """Keep the stage fee table upserted as each day's raw fee files land.

    Every micro-batch adds the winning rows of its load day. Days go into the
    stored table once they are over: further files of the last day may have
    rows that win against those already there.
    """
    streamed = StreamedTable(spark, f"{state}/stage_outlet_fees")

    def fold(waiting: DataFrame) -> tuple[DataFrame, DataFrame]:
        day = F.to_date(fees.LOAD_TIME)
        last = F.lit(waiting.agg(F.max(day)).first()[0])
        stored = streamed.stored()
        over = materialize(fees.replay_source(waiting.where(day < last), dim))
        return fees.apply_replay(initial_stage if stored is None else stored, over), waiting.where(day == last)

    def each(batch: DataFrame, batch_id: int) -> None:
        streamed.add(fee_changes(_checked(batch, RAW_FEE_SCHEMA)), batch_id, fold)

    _run(read_landing(spark, landing, RAW_FEE_SCHEMA).writeStream.foreachBatch(each), f"{state}/checkpoint", trigger_once)
    return stored_fees(streamed, dim, initial_stage)
