"""Keyed merges that return the next state of a target table.

Parquet tables have no row-level ``MERGE``/``UPDATE``, so a merge here is a
join that produces the *whole next table*; a sink then publishes it
(:func:`mercurate.sources.tables.publish`). Semantics follow a warehouse
``MERGE`` statement:

* keys compare with ``=``, so NULL keys never match;
* an optional ``target_condition`` (reading target columns only) is part of
  the match, so a target row failing it is kept and the source row is
  inserted;
* an optional ``guard`` (reading both sides) decides whether a match is
  updated; a matched but unguarded row is kept as is and not inserted;
* assignments copy NULLs; target columns without an assignment keep their
  value on update and are NULL on insert;
* several source rows matching one target row is an error.

Plan shape. When the source is measured to be small it is broadcast:
``target LEFT JOIN source`` runs map-side, and inserts are
``source LEFT ANTI (target keys LEFT SEMI source keys)``, again map-side, so
the large target is scanned twice (the second time only its key columns) and
never shuffled. Beyond the bound both sides are hash-partitioned on the keys
for one full outer join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercurate.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded

_T_HIT = "__merge_target_row"
_S_HIT = "__merge_source_row"
_S_COUNT = "__merge_source_count"
_SPREAD = "__merge_spread"


def t(name: str) -> Column:
    """Reference a target column inside merge conditions and assignments."""
    return F.col(f"t.`{name}`")


def s(name: str) -> Column:
    """Reference a source column inside merge conditions and assignments."""
    return F.col(f"s.`{name}`")


def _spread(rows: DataFrame, keys: Sequence[str]) -> Column:
    """0 for rows that can match; rows with a NULL key cannot, and get a hash that deals them out to all tasks."""
    missing = F.greatest(F.lit(False), *[F.col(f"`{k}`").isNull() for k in keys])
    return F.when(missing, F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])).otherwise(F.lit(0).cast("long"))


def merge_into(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] | Sequence[tuple[str, str]],
    *,
    update: Mapping[str, Column] | None = None,
    insert: Mapping[str, Column] | None = None,
    target_condition: Column | None = None,
    guard: Column | None = None,
    check_unique: bool = True,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Return the target after ``MERGE source INTO target ON keys``.

    ``keys`` are column names shared by both sides, or ``(target, source)``
    name pairs. ``update`` maps target columns to expressions over ``t(...)``
    and ``s(...)``; ``insert`` maps target columns to expressions over
    ``s(...)`` and is ``None`` for an update-only merge. Set
    ``check_unique=False`` only when the source is already one row per key.
    """
    pairs = [(k, k) if isinstance(k, str) else tuple(k) for k in keys]
    update = dict(update or {})
    target_cols = target.columns
    unknown = [c for c in list(update) + list(insert or {}) if c not in target_cols]
    if unknown:
        raise ValueError(f"assignments to columns the target lacks: {unknown}")

    src = source.withColumn(_S_HIT, F.lit(True))
    if check_unique:
        src = src.withColumn(
            _S_COUNT, F.count(F.lit(1)).over(Window.partitionBy(*[F.col(sk) for _, sk in pairs]))
        )
    src, small = broadcast_if_bounded(src, broadcast_rows)
    s_df = src.alias("s")
    t_df = target.withColumn(_T_HIT, F.lit(True)).alias("t")

    on = F.lit(True)
    for tk, sk in pairs:
        on = on & (t(tk) == s(sk))
    if target_condition is not None:
        on = on & target_condition

    matched = F.col(f"t.{_T_HIT}").isNotNull() & F.col(f"s.{_S_HIT}").isNotNull()
    do_update = matched & guard if guard is not None else matched
    conflict_msg = "merge: several source rows match one target row"

    def target_row() -> list[Column]:
        cols = []
        for i, c in enumerate(target_cols):
            value = t(c)
            if c in update:
                value = F.when(do_update, update[c]).otherwise(t(c))
            if check_unique and i == 0:
                value = F.when(
                    matched & (F.col(f"s.{_S_COUNT}") > 1), F.raise_error(F.lit(conflict_msg))
                ).otherwise(value)
            cols.append(value.cast(target.schema[c].dataType).alias(c))
        return cols

    def inserted_row() -> list[Column]:
        cols = []
        for c in target_cols:
            expr = insert.get(c) if insert else None
            value = expr if expr is not None else F.lit(None)
            cols.append(value.cast(target.schema[c].dataType).alias(c))
        return cols

    if insert is None:
        return t_df.join(s_df, on, "left").select(*target_row())

    if small:
        kept = t_df.join(s_df, on, "left").select(*target_row())
        hit_names = [f"__merge_key_{i}" for i in range(len(pairs))]
        t_keys = target.alias("t")
        if target_condition is not None:
            t_keys = t_keys.where(target_condition)
        t_keys = t_keys.select(*[t(tk).alias(h) for (tk, _), h in zip(pairs, hit_names)])
        s_keys = source.select(*[F.col(sk).alias(h) for (_, sk), h in zip(pairs, hit_names)])
        hit_keys = t_keys.join(F.broadcast(s_keys), hit_names, "left_semi").distinct()
        miss_on = F.lit(True)
        for (_, sk), h in zip(pairs, hit_names):
            miss_on = miss_on & (s(sk) == F.col(f"h.{h}"))
        inserted = s_df.join(F.broadcast(hit_keys.alias("h")), miss_on, "left_anti").select(*inserted_row())
        return kept.unionByName(inserted)

    t_df = target.withColumn(_T_HIT, F.lit(True)).withColumn(_SPREAD, _spread(target, [tk for tk, _ in pairs])).alias("t")
    s_df = src.withColumn(_SPREAD, _spread(source, [sk for _, sk in pairs])).alias("s")
    joined = t_df.join(s_df, on & (t(_SPREAD) == s(_SPREAD)), "full_outer")
    target_present = F.col(f"t.{_T_HIT}").isNotNull()
    merged_cols = []
    for c, kept_col, new_col in zip(target_cols, target_row(), inserted_row()):
        merged_cols.append(F.when(target_present, kept_col).otherwise(new_col).alias(c))
    return joined.select(*merged_cols)


def first_and_last(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Per key, the whole first and last row by ``order_by`` (NULLs first) as ``__first``/``__last`` structs."""
    rest = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_by)], *[F.col(c) for c in rest])
    return rows.groupBy(*keys).agg(F.min(packed).alias("__first"), F.max(packed).alias("__last"))


def upsert_on_duplicate(
    target: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Apply ``rows`` in ``order_by`` order as insert-or-update-on-duplicate statements.

    A new key is inserted from its first row, then each later row of the key
    sets only ``update_cols``; so update columns end with the key's last row
    and the others keep the first row's values. Keys already in ``target``
    get the last row's ``update_cols``. Computed with two aggregates per key
    (no ordered replay), then one merge.
    """
    per_key = first_and_last(rows, keys, order_by)
    cols = [c for c in target.columns]
    source = per_key.select(
        *keys,
        *[(F.col(f"__last.`{c}`") if c in update_cols else F.col(f"__first.`{c}`")).alias(c)
          for c in cols if c not in keys],
    )
    return merge_into(
        target, source, list(keys),
        update={c: s(c) for c in update_cols},
        insert={c: s(c) for c in cols},
        check_unique=False,  # one source row per key
        broadcast_rows=0,  # measuring the source would compute it twice
    )
