"""Outlet fee curation: raw fee loads into the keyed stage fee table.

Tables
------
``raw_outlet_fees``   raw fee lines, appended per delivered file.
``fee_categories``    fee category dimension (small; may repeat a fee id).
``stage_outlet_fees`` curated fees keyed by (internal_mid, period, fee_id).

Each job has a pure form (DataFrames in, DataFrame out) and a runnable form
taking ``(spark, root)`` where ``root`` is a folder of tables. Runnable forms
that change a table publish the next state as a new version
(:mod:`mercurate.sources.tables`) and return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurate.functions.rules import classify_codes
from mercurate.operators.aggregates import count_copies, smallest_row_per_key
from mercurate.operators.filters import latest_batch, require_not_null
from mercurate.operators.joins import lookup_left, lookup_overwrite, route_by_key
from mercurate.operators.merge import merge_into, s, t
from mercurate.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded, materialize
from mercurate.operators.windows import desc_nulls_last, latest_per_key
from mercurate.plans.common import DEFAULT_RUN_TIME, date_lit, publish_and_read, stored, ts_lit
from mercurate.session import scratch_path
from mercurate.sources import catalog
from mercurate.sources.tables import load, publish, scan_table, table_exists

FEE_KEYS = ["internal_mid", "period", "fee_id"]
CATEGORY_COLUMNS = ["fee_category_l1", "fee_category_l2", "fee_category_l3"]
DIM_CATEGORY_COLUMNS = ["rate_fee_category_l1", "rate_fee_category_l2", "fee_category_l3"]
RAW_FEE_COLUMNS = [
    "internal_mid", "period", "fee_id", "fee_value",
    "meta_file_name", "meta_insert_timestamp", "meta_validation_errors",
]
STAGE_FEE_COLUMNS = FEE_KEYS + ["fee_value"] + CATEGORY_COLUMNS + ["insert_timestamp", "update_timestamp"]
LOAD_TIME = "meta_insert_timestamp"


def _inputs(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load(spark, root, n) for n in names]


# --------------------------------------------------------------------------
# Building blocks
# --------------------------------------------------------------------------


def reduce_fee_dimension(dim: DataFrame) -> DataFrame:
    """One whole dimension row per fee id: smallest (l1, l2, l3), NULLs last."""
    return smallest_row_per_key(dim.select("fee_id", *DIM_CATEGORY_COLUMNS), ["fee_id"], DIM_CATEGORY_COLUMNS)


def winning_fee_per_key(rows: DataFrame) -> DataFrame:
    """Reduce fee rows to one per key with the winning ``fee_value``.

    The winner is the latest load time, then the greatest value (NULL last),
    then the greatest file name; equal rows give the same answer, so exact
    repeats count once. ``max`` over a struct has a map-side partial step (Spark
    sorts for it, as the struct holds text): a hot outlet is pre-reduced in every task.
    """
    return rows.groupBy(*FEE_KEYS).agg(F.max(winner_order()).alias("__w")).select(
        *FEE_KEYS, F.col("__w.v").alias("fee_value")
    )


def winner_order() -> Column:
    return F.struct(
        F.col(LOAD_TIME).alias("ts"), F.col("fee_value").alias("v"), F.col("meta_file_name").alias("f")
    )


def category_lookup(dim: DataFrame) -> DataFrame:
    """The reduced dimension as ``(__dim_fee_id, fee_category_l1..l3)``, broadcast when provably small."""
    reduced = reduce_fee_dimension(dim).select(
        F.col("fee_id").alias("__dim_fee_id"),
        *[F.col(d).alias(c) for d, c in zip(DIM_CATEGORY_COLUMNS, CATEGORY_COLUMNS)],
    )
    reduced, _ = broadcast_if_bounded(reduced)
    return reduced


def with_dimension_categories(df: DataFrame, dim: DataFrame | None = None,
                              lookup: DataFrame | None = None) -> DataFrame:
    """Attach the reduced dimension's categories as ``fee_category_l1..l3``.

    Pass a prepared ``lookup`` (:func:`category_lookup`) to reuse it across runs.
    """
    lookup = lookup if lookup is not None else category_lookup(dim)
    return df.join(lookup, df["fee_id"] == lookup["__dim_fee_id"], "left").drop("__dim_fee_id")


def valid_fee_rows(raw: DataFrame) -> DataFrame:
    return require_not_null(raw, FEE_KEYS)


# --------------------------------------------------------------------------
# Newest-day load (the nightly merge)
# --------------------------------------------------------------------------


def fee_load_source(raw: DataFrame, dim: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Winners of the newest load day with their categories, one row per key.

    The newest day is looked for around ``now`` first.
    """
    day_rows = valid_fee_rows(latest_batch(raw, LOAD_TIME, near=now))
    return with_dimension_categories(winning_fee_per_key(day_rows), dim)


def merge_fee_load(stage: DataFrame, source: DataFrame, now: dt.datetime,
                   broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Merge one day's winners into the stage table (audited upsert).

    A stage row matches on the three keys when its insert date is not after
    ``now``'s date (a NULL insert time never matches). Matches take the
    value and categories, NULLs included, and ``update_timestamp = now``;
    unmatched winners are inserted with both audit columns set to ``now``.
    """
    now_ts = ts_lit(now)
    return merge_into(
        stage.select(*STAGE_FEE_COLUMNS),
        source,
        FEE_KEYS,
        target_condition=F.to_date(t("insert_timestamp")) <= date_lit(now),
        update={
            "fee_value": s("fee_value"),
            **{c: s(c) for c in CATEGORY_COLUMNS},
            "update_timestamp": now_ts,
        },
        insert={
            **{c: s(c) for c in FEE_KEYS},
            "fee_value": s("fee_value"),
            **{c: s(c) for c in CATEGORY_COLUMNS},
            "insert_timestamp": now_ts,
            "update_timestamp": now_ts,
        },
        check_unique=False,  # the source is grouped by the merge keys
        broadcast_rows=broadcast_rows,
    )


def next_stage_after_load(raw: DataFrame, dim: DataFrame, stage: DataFrame, now: dt.datetime) -> DataFrame:
    """The stage fee table after loading the newest raw day."""
    source = materialize(fee_load_source(raw, dim, now))
    return merge_fee_load(stage, source, now)


def load_latest_outlet_fees(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_RUN_TIME,
                            target: str | None = None) -> DataFrame:
    """Upsert the newest load day's raw fees, with categories, into the stage table.

    Reads ``raw_outlet_fees``, ``fee_categories`` and ``stage_outlet_fees``
    from ``root`` (or the versioned ``target`` when it already exists), and
    publishes the next stage state to ``target``. Rerunning with the same
    ``now`` on the published state changes nothing.

    A ``target`` of the catalog that is partitioned by ``period`` is changed in
    place: only the periods of the day's fees are read and written.
    """
    raw, dim = _inputs(spark, root, "raw_outlet_fees", "fee_categories")
    if target and catalog.partition_columns(spark, target) == ["period"]:
        source = materialize(fee_load_source(raw, dim, now))
        catalog.merge_partitions(target, source, lambda stage: merge_fee_load(stage, source, now))
        return scan_table(spark, target).select(*STAGE_FEE_COLUMNS)
    stage = stored(spark, root, "stage_outlet_fees", target)
    return publish_and_read(spark, next_stage_after_load(raw, dim, stage, now), target, "stage_outlet_fees")


def refresh_categories(stage: DataFrame, dim: DataFrame) -> DataFrame:
    """Reapply the reduced dimension to every stage row (update only).

    Rows whose fee id the dimension lacks keep all values; nothing else,
    including ``update_timestamp``, changes.
    """
    reduced = reduce_fee_dimension(dim)
    return lookup_overwrite(
        stage.select(*STAGE_FEE_COLUMNS), reduced, [("fee_id", "fee_id")],
        list(zip(CATEGORY_COLUMNS, DIM_CATEGORY_COLUMNS)),
    )


def refresh_fee_categories(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Reapply the fee category dimension to all stored stage fee rows and publish."""
    (dim,) = _inputs(spark, root, "fee_categories")
    stage = stored(spark, root, "stage_outlet_fees", target)
    return publish_and_read(spark, refresh_categories(stage, dim), target, "stage_outlet_fees")


def daily_fee_refresh(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_RUN_TIME,
                      target: str | None = None) -> DataFrame:
    """Nightly fee run: newest-day load, then category refresh, published once.

    Both steps form one plan, so the stage table is published only when the
    whole run succeeds.
    """
    raw, dim = _inputs(spark, root, "raw_outlet_fees", "fee_categories")
    stage = stored(spark, root, "stage_outlet_fees", target)
    loaded = next_stage_after_load(raw, dim, stage, now)
    return publish_and_read(spark, refresh_categories(loaded, dim), target, "stage_outlet_fees")


# --------------------------------------------------------------------------
# Rule-based curation (fixed fee-code rules)
# --------------------------------------------------------------------------


def classify_fees(raw: DataFrame) -> DataFrame:
    """Raw rows plus the three categories of the fixed fee-code rules."""
    return raw.select(*raw.columns, *classify_codes("fee_id"))


def curated_incoming(raw: DataFrame) -> DataFrame:
    """Valid raw rows reduced to one per key (latest load, NULL last) and classified."""
    latest = latest_per_key(
        valid_fee_rows(raw).select(*RAW_FEE_COLUMNS[:6]),
        FEE_KEYS,
        [desc_nulls_last(LOAD_TIME), desc_nulls_last("fee_value"), desc_nulls_last("meta_file_name")],
    )
    return classify_fees(latest.select(*FEE_KEYS, "fee_value"))


def update_or_append(stage: DataFrame, incoming: DataFrame, now: dt.datetime) -> DataFrame:
    """Rewrite stage rows of known keys with incoming values; append new keys."""
    now_ts = ts_lit(now)
    return merge_into(
        stage.select(*STAGE_FEE_COLUMNS),
        incoming,
        FEE_KEYS,
        update={"fee_value": s("fee_value"), **{c: s(c) for c in CATEGORY_COLUMNS}, "update_timestamp": now_ts},
        insert={
            **{c: s(c) for c in FEE_KEYS + ["fee_value"] + CATEGORY_COLUMNS},
            "insert_timestamp": now_ts,
            "update_timestamp": now_ts,
        },
        check_unique=False,  # incoming is reduced to one row per key
        broadcast_rows=0,  # incoming grows with the raw history: shuffle both sides
    )


def curate_outlet_fees(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_RUN_TIME,
                       target: str | None = None) -> DataFrame:
    """Classify raw fees by fee-code rules, update known keys, append new ones."""
    (raw,) = _inputs(spark, root, "raw_outlet_fees")
    stage = stored(spark, root, "stage_outlet_fees", target)
    return publish_and_read(spark, update_or_append(stage, curated_incoming(raw), now), target, "stage_outlet_fees")


def append_new_accounts(stage: DataFrame, raw: DataFrame, now: dt.datetime) -> DataFrame:
    """Stage rows unchanged plus classified raw rows of accounts the stage lacks.

    Insert-only: matching is on ``internal_mid`` alone and raw repeats are
    all appended.
    """
    now_ts = ts_lit(now)
    known = stage.select("internal_mid").distinct()
    new_rows = (
        raw.where(F.col("internal_mid").isNotNull())
        .join(known, "internal_mid", "left_anti")
        .select(*FEE_KEYS, "fee_value", *classify_codes("fee_id"))
        .withColumn("insert_timestamp", now_ts)
        .withColumn("update_timestamp", now_ts)
    )
    return stage.select(*STAGE_FEE_COLUMNS).unionByName(new_rows.select(*STAGE_FEE_COLUMNS))


def curate_outlet_fees_keep(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_RUN_TIME,
                            target: str | None = None) -> DataFrame:
    """Classify raw fees and append only rows whose account the stage lacks."""
    (raw,) = _inputs(spark, root, "raw_outlet_fees")
    stage = stored(spark, root, "stage_outlet_fees", target)
    return publish_and_read(spark, append_new_accounts(stage, raw, now), target, "stage_outlet_fees")


# --------------------------------------------------------------------------
# Rebuild and replay from the raw history
# --------------------------------------------------------------------------


def rebuild_from_history(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """One current stage row per key from the whole raw history."""
    valid = require_not_null(raw, FEE_KEYS + [LOAD_TIME])
    per_key = valid.groupBy(*FEE_KEYS).agg(
        F.max(winner_order()).alias("__w"),
        F.min(LOAD_TIME).alias("insert_timestamp"),
        F.max(LOAD_TIME).alias("update_timestamp"),
    ).select(*FEE_KEYS, F.col("__w.v").alias("fee_value"), "insert_timestamp", "update_timestamp")
    return with_dimension_categories(per_key, dim).select(*STAGE_FEE_COLUMNS)


def rebuild_stage_fees_from_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Recover the stage fee table from the whole raw load history and publish it."""
    raw, dim = _inputs(spark, root, "raw_outlet_fees", "fee_categories")
    return publish_and_read(spark, rebuild_from_history(raw, dim), target, "stage_outlet_fees")


def replay_source(raw: DataFrame, dim: DataFrame | None, first_day: dt.date | None = None,
                  last_day: dt.date | None = None, lookup: DataFrame | None = None) -> DataFrame:
    """Per key, what a night-by-night replay of load days needs.

    For the valid rows loaded on days in ``[first_day, last_day]``: the first
    and last load day of the key, the winner of its last day (the overall
    winner, since its latest load is on that day) and its categories.
    """
    rows = require_not_null(raw, FEE_KEYS + [LOAD_TIME])
    if first_day is not None:
        rows = rows.where(F.col(LOAD_TIME) >= ts_lit(first_day))
    if last_day is not None:
        rows = rows.where(F.col(LOAD_TIME) < ts_lit(last_day + dt.timedelta(days=1)))
    per_key = rows.groupBy(*FEE_KEYS).agg(
        F.max(winner_order()).alias("__w"),
        F.to_date(F.min(LOAD_TIME)).alias("first_day"),
        F.to_date(F.max(LOAD_TIME)).alias("last_day"),
    ).select(*FEE_KEYS, F.col("__w.v").alias("fee_value"), "first_day", "last_day")
    return with_dimension_categories(per_key, dim, lookup)


def apply_replay(stage: DataFrame, source: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Stage state after loading each day of ``source`` in order, each at midnight after it.

    Equivalent to running :func:`merge_fee_load` once per day:

    * a stage row matches on a day D when ``date(insert_timestamp) <= D + 1``;
      that test only gets easier as D grows, so a row matched on any day is
      matched on the key's last day, which decides its final values and
      ``update_timestamp = last_day + 1``;
    * a key is inserted once, on its first day, when no stage row matches
      then; the inserted row matches every later day, so it ends with
      ``insert_timestamp = first_day + 1`` and the last day's values.

    A source with a proven row bound (one day, a few days) is broadcast, so
    the stage table is scanned but never shuffled; a whole-history source
    is joined by shuffling both sides. Callers should checkpoint ``source``.
    """
    src_b, small = broadcast_if_bounded(source, broadcast_rows)
    st = stage.select(*STAGE_FEE_COLUMNS).alias("t")
    src = src_b.alias("s")
    keys_on = (t("internal_mid") == s("internal_mid")) & (t("period") == s("period")) & (t("fee_id") == s("fee_id"))
    insert_day = F.to_date(t("insert_timestamp"))

    updated = st.join(src, keys_on & (insert_day <= F.date_add(s("last_day"), 1)), "left")
    hit = s("last_day").isNotNull()
    kept = updated.select(
        *[t(c).alias(c) for c in FEE_KEYS],
        F.when(hit, s("fee_value")).otherwise(t("fee_value")).alias("fee_value"),
        *[F.when(hit, s(c)).otherwise(t(c)).alias(c) for c in CATEGORY_COLUMNS],
        t("insert_timestamp").alias("insert_timestamp"),
        F.when(hit, _next_midnight(s("last_day"))).otherwise(t("update_timestamp")).alias("update_timestamp"),
    )
    blockers = stage.select(*FEE_KEYS, F.to_date("insert_timestamp").alias("insert_day")).where(
        F.col("insert_day").isNotNull()
    ).alias("b")
    first_days = source.select(*FEE_KEYS, "first_day")
    first_days = (F.broadcast(first_days) if small else first_days).alias("s")
    blocked_on = (
        (F.col("b.internal_mid") == s("internal_mid")) & (F.col("b.period") == s("period"))
        & (F.col("b.fee_id") == s("fee_id")) & (F.col("b.insert_day") <= F.date_add(s("first_day"), 1))
    )
    blocked = blockers.join(first_days, blocked_on, "left_semi").select(*FEE_KEYS).distinct()
    if small:
        blocked = F.broadcast(blocked)
    inserted = source.join(blocked, FEE_KEYS, "left_anti").select(
        *FEE_KEYS, "fee_value", *CATEGORY_COLUMNS,
        _next_midnight(F.col("first_day")).alias("insert_timestamp"),
        _next_midnight(F.col("last_day")).alias("update_timestamp"),
    )
    return kept.unionByName(inserted).select(
        *[F.col(c).cast(stage.schema[c].dataType).alias(c) for c in STAGE_FEE_COLUMNS]
    )


def _next_midnight(day: Column) -> Column:
    return F.date_add(day, 1).cast("timestamp_ntz")


def load_days(raw: DataFrame) -> list[dt.date]:
    """Distinct calendar days holding a load time (a small driver-side list)."""
    rows = raw.where(F.col(LOAD_TIME).isNotNull()).select(F.to_date(LOAD_TIME).alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows)


def backfill_fee_loads(spark: SparkSession, raw: DataFrame, dim: DataFrame, stage: DataFrame,
                       target: str, days_per_commit: int | None = None) -> DataFrame:
    """Replay every load day in order onto ``stage``, publishing to ``target``.

    Progress is the last completed load day, stored with each published
    version in ``<target>_progress``. A restart continues after that day from
    the published state, so a stop between commits neither loses nor repeats
    a day. ``days_per_commit`` bounds the work between commits; by default
    all remaining days go in one merge.
    """
    progress = f"{target.rstrip('/')}_progress"
    done: dt.date | None = None
    if table_exists(spark, progress) and table_exists(spark, target):
        done = scan_table(spark, progress).agg(F.max("last_completed_day")).first()[0]
        state = scan_table(spark, target)
    else:
        state = stage
    if days_per_commit is None:
        # One merge for all remaining days: the source itself tells the last day.
        first = done + dt.timedelta(days=1) if done is not None else None
        source = materialize(replay_source(raw, dim, first))
        last = source.agg(F.max("last_day")).first()[0]
        days = [last] if last is not None else []
        if last is not None:
            publish(apply_replay(state, source), target)
            publish(spark.createDataFrame([(last,)], "last_completed_day date"), progress)
    else:
        days = [d for d in load_days(raw) if done is None or d > done]
        for i in range(0, len(days), days_per_commit):
            chunk = days[i:i + days_per_commit]
            source = materialize(replay_source(raw, dim, chunk[0], chunk[-1]))
            publish(apply_replay(state, source), target)
            publish(spark.createDataFrame([(chunk[-1],)], "last_completed_day date"), progress)
            state = scan_table(spark, target)
    if not days and not table_exists(spark, target):
        publish(state.select(*STAGE_FEE_COLUMNS), target)
    return scan_table(spark, target)


def backfill_outlet_fee_loads(spark: SparkSession, root: str, target: str | None = None,
                              days_per_commit: int | None = None) -> DataFrame:
    """Rebuild the stage fee table by replaying the newest-day load for every load day."""
    raw, dim, stage = _inputs(spark, root, "raw_outlet_fees", "fee_categories", "stage_outlet_fees")
    target = target or scratch_path(spark, "stage_outlet_fees_backfill")
    return backfill_fee_loads(spark, raw, dim, stage, target, days_per_commit)


# --------------------------------------------------------------------------
# Row-level views and checks of the raw loads
# --------------------------------------------------------------------------


def latest_fee_load_day(spark: SparkSession, root: str) -> DataFrame:
    """One row: the calendar day of the newest raw load time (NULL if none)."""
    (raw,) = _inputs(spark, root, "raw_outlet_fees")
    return raw.agg(F.to_date(F.max(LOAD_TIME)).alias("latest_load_day"))


def select_latest_fee_batch(spark: SparkSession, root: str) -> DataFrame:
    """Raw fee rows loaded on the newest load day of the whole table."""
    (raw,) = _inputs(spark, root, "raw_outlet_fees")
    return latest_batch(raw.select(*RAW_FEE_COLUMNS), LOAD_TIME)


def drop_rows_missing_fee_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw fee rows having every key and a load time (only NULL is missing)."""
    (raw,) = _inputs(spark, root, "raw_outlet_fees")
    return require_not_null(raw.select(*RAW_FEE_COLUMNS), FEE_KEYS + [LOAD_TIME])


def classify_fee_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every raw fee row with the three categories of the fixed fee-code rules."""
    (raw,) = _inputs(spark, root, "raw_outlet_fees")
    return classify_fees(raw.select(*RAW_FEE_COLUMNS))


def lookup_fee_categories(spark: SparkSession, root: str) -> DataFrame:
    """Raw fee rows with the dimension's categories; misses get NULLs, repeats fan out."""
    raw, dim = _inputs(spark, root, "raw_outlet_fees", "fee_categories")
    return lookup_left(raw.select(*RAW_FEE_COLUMNS), dim, [("fee_id", "fee_id")], DIM_CATEGORY_COLUMNS)


def dedupe_fee_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The fee category dimension reduced to one whole row per fee id."""
    (dim,) = _inputs(spark, root, "fee_categories")
    return reduce_fee_dimension(dim)


def route_incoming_fees(raw: DataFrame, stage: DataFrame) -> DataFrame:
    """Valid raw rows tagged ``existing`` or ``new`` by the stage table's keys."""
    incoming = valid_fee_rows(raw).select(*FEE_KEYS, "fee_value", LOAD_TIME)
    return route_by_key(incoming, stage, FEE_KEYS, "route")


def split_fees_existing_new(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Route incoming fee rows by key and write each route to its own folder."""
    raw, stage = _inputs(spark, root, "raw_outlet_fees", "stage_outlet_fees")
    routed = route_incoming_fees(raw, stage)
    target = target or scratch_path(spark, "fee_routes")
    publish(routed, target, partition_by=["route"])
    return scan_table(spark, target).select(*FEE_KEYS, "fee_value", LOAD_TIME, "route")


# Rejection reasons in report order: (reason, column, True when a NULL is the problem).
REJECTION_REASONS = [
    ("missing_internal_mid", "internal_mid", True),
    ("missing_period", "period", True),
    ("missing_fee_id", "fee_id", True),
    ("missing_load_time", LOAD_TIME, True),
    ("validation_errors", "meta_validation_errors", False),
]


def with_rejection_reasons(raw: DataFrame) -> DataFrame:
    """Every raw row with ``reasons`` (in a fixed order) and ``status``."""
    reasons = F.filter(
        F.array(*[
            F.when(F.col(col).isNull() if when_null else F.col(col).isNotNull(), F.lit(name))
            for name, col, when_null in REJECTION_REASONS
        ]),
        lambda x: x.isNotNull(),
    )
    return raw.select(*RAW_FEE_COLUMNS, reasons.alias("reasons")).select(
        *RAW_FEE_COLUMNS,
        F.when(F.size("reasons") > 0, F.lit("rejected")).otherwise(F.lit("valid")).alias("status"),
        "reasons",
    )


def quarantine_invalid_fee_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Split raw fee rows into loadable and quarantined folders, with reasons."""
    (raw,) = _inputs(spark, root, "raw_outlet_fees")
    target = target or scratch_path(spark, "fee_quarantine")
    publish(with_rejection_reasons(raw), target, partition_by=["status"])
    return scan_table(spark, target).select(*RAW_FEE_COLUMNS, "status", "reasons")


def merge_conflicts(raw: DataFrame, dim: DataFrame, stage: DataFrame, now: dt.datetime) -> DataFrame:
    """Stage rows that two or more distinct newest-day source rows would update."""
    day_rows = valid_fee_rows(latest_batch(raw.select(*RAW_FEE_COLUMNS), LOAD_TIME))
    sources = lookup_left(day_rows, dim, [("fee_id", "fee_id")], DIM_CATEGORY_COLUMNS).distinct()
    per_key = sources.groupBy(*FEE_KEYS).agg(F.count(F.lit(1)).alias("n_sources")).where(F.col("n_sources") >= 2)
    per_key, _ = broadcast_if_bounded(materialize(per_key))
    dated = stage.where(F.to_date("insert_timestamp") <= date_lit(now))
    return dated.join(per_key, FEE_KEYS, "inner").select(*FEE_KEYS, "insert_timestamp", "n_sources")


def fee_merge_conflicts(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """List stage rows the newest-day merge would update from several source rows."""
    raw, dim, stage = _inputs(spark, root, "raw_outlet_fees", "fee_categories", "stage_outlet_fees")
    return merge_conflicts(raw, dim, stage, now)


def stage_fee_duplicate_keys(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Fee keys stored more than once, with how many of those rows are dated by ``as_of``."""
    (stage,) = _inputs(spark, root, "stage_outlet_fees")
    dated = F.col("insert_timestamp").isNotNull() & (F.to_date("insert_timestamp") <= date_lit(as_of))
    return (
        stage.groupBy(*FEE_KEYS)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(dated, F.lit(1))).alias("n_dated"))
        .where(F.col("n_rows") >= 2)
    )


def dedupe_raw_fee_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw fee rows (all columns, NULLs equal) with their copy counts."""
    (raw,) = _inputs(spark, root, "raw_outlet_fees")
    return count_copies(raw.select(*RAW_FEE_COLUMNS))


def fee_dimension_misses(spark: SparkSession, root: str) -> DataFrame:
    """Fee ids used in raw loads that the dimension lacks, with counts and load span."""
    raw, dim = _inputs(spark, root, "raw_outlet_fees", "fee_categories")
    known = dim.select("fee_id").where(F.col("fee_id").isNotNull()).distinct()
    known, _ = broadcast_if_bounded(known)
    return (
        raw.where(F.col("fee_id").isNotNull())
        .join(known, "fee_id", "left_anti")
        .groupBy("fee_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(LOAD_TIME).alias("first_load"),
            F.max(LOAD_TIME).alias("last_load"),
        )
    )


def unknown_fee_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Outlet ids in raw loads that are not accounts today, with row counts.

    Spark pushes the anti join below the count; with a small account table it
    is a broadcast join, and with a large one AQE's skew handling splits the
    rows of a hot outlet across tasks.
    """
    raw, accounts = _inputs(spark, root, "raw_outlet_fees", "account_attributes")
    counts = raw.where(F.col("internal_mid").isNotNull()).groupBy("internal_mid").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(accounts.select("internal_mid"), "internal_mid", "left_anti")


def profile_fee_loads_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per load day: exact row and rejection counts and an approximate distinct-outlet count.

    ``approx_count_distinct`` is a HyperLogLog++ sketch merged map-side;
    ``rsd`` is its relative standard deviation.
    """
    (raw,) = _inputs(spark, root, "raw_outlet_fees")
    return (
        raw.where(F.col(LOAD_TIME).isNotNull())
        .groupBy(F.to_date(LOAD_TIME).alias("load_day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("meta_validation_errors").alias("n_rejected"),
            F.approx_count_distinct("internal_mid", rsd).alias("approx_outlets"),
        )
    )


def approx_fee_value_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of fee values per fee id (rank error about 1/accuracy)."""
    (raw,) = _inputs(spark, root, "raw_outlet_fees")
    q = F.percentile_approx("fee_value", [0.5, 0.9, 0.99], accuracy)
    return (
        raw.where(F.col("fee_id").isNotNull() & F.col("fee_value").isNotNull())
        .groupBy("fee_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select(
            "fee_id", "n",
            *[F.col("__q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
        )
    )
