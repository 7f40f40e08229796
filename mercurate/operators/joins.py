"""Equi-joins for enrichment, membership flags and routing.

NULL keys never match. Membership tests first reduce the other side to its
distinct keys, so a key repeated many times (or a hot key holding a large
share of rows) is shipped once, and repeated entries never repeat rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercurate.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded


def lookup_left(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]],
    columns: Sequence[str],
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``columns`` of ``dim``: a miss gives NULLs, repeated dim keys fan out."""
    names = [f"__lk{i}" for i in range(len(on))]
    right = dim.select(*[F.col(dk).alias(n) for (_, dk), n in zip(on, names)], *[F.col(c) for c in columns])
    right, _ = broadcast_if_bounded(right, broadcast_rows)
    cond = F.lit(True)
    for (lk, _), n in zip(on, names):
        cond = cond & (df[lk] == right[n])
    return df.join(right, cond, "left").drop(*names)


def lookup_overwrite(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]],
    columns: Sequence[tuple[str, str]],
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """On a hit overwrite ``(target, dim)`` columns, NULLs included; a miss keeps the row.

    ``dim`` must be one row per key (reduce it first).
    """
    names = [f"__lk{i}" for i in range(len(on))]
    right = dim.select(
        *[F.col(dk).alias(n) for (_, dk), n in zip(on, names)],
        *[F.col(dc).alias(f"__lv_{tc}") for tc, dc in columns],
        F.lit(True).alias("__hit"),
    )
    right, _ = broadcast_if_bounded(right, broadcast_rows)
    cond = F.lit(True)
    for (lk, _), n in zip(on, names):
        cond = cond & (df[lk] == right[n])
    joined = df.join(right, cond, "left")
    hit = F.col("__hit").isNotNull()
    out = []
    overwritten = dict(columns)
    for c in df.columns:
        if c in overwritten:
            out.append(F.when(hit, F.col(f"__lv_{c}")).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def mark_members(
    df: DataFrame,
    column: str,
    members: DataFrame,
    member_column: str,
    out: str,
    broadcast_rows: int = 0,
) -> DataFrame:
    """Boolean ``out``: ``df[column]`` equals some ``members[member_column]``.

    Never NULL: a NULL value or a miss gives FALSE. The member side is reduced
    to distinct non-NULL values before the join. Pass ``broadcast_rows`` when
    the member list is a small dimension; by default the planner (and AQE at
    run time) chooses the join from measured sizes.
    """
    keys = (
        members.select(F.col(member_column).alias("__member"))
        .where(F.col("__member").isNotNull())
        .distinct()
        .withColumn("__is_member", F.lit(True))
    )
    keys, _ = broadcast_if_bounded(keys, broadcast_rows)
    joined = df.join(keys, df[column] == keys["__member"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__is_member"), F.lit(False))).drop("__member", "__is_member")


def bridge_flag(
    df: DataFrame,
    bridge: DataFrame,
    members: DataFrame,
    on: str,
    via: str,
    member_column: str,
    out: str,
) -> DataFrame:
    """Flag rows whose ``on`` id, translated through ``bridge`` to ``via``, is a member.

    Reduced to one flag per row of ``df``: TRUE when any bridge path hits,
    else FALSE, never NULL; repeated bridge rows or members add no rows.
    """
    hits = (
        mark_members(bridge.select(on, via), via, members, member_column, "__bridge_hit")
        .where(F.col("__bridge_hit")).select(F.col(on).alias("__bridge_id")).distinct()
    )
    return mark_members(df, on, hits, "__bridge_id", out)


def route_by_key(incoming: DataFrame, target: DataFrame, keys: Sequence[str], out: str,
                 hit: str = "existing", miss: str = "new") -> DataFrame:
    """Tag each incoming row with ``hit`` or ``miss`` by whether ``target`` has its key, in one pass."""
    names = [f"__rk{i}" for i in range(len(keys))]
    target_keys = (
        target.select(*[F.col(k).alias(n) for k, n in zip(keys, names)]).distinct().withColumn("__found", F.lit(True))
    )
    cond = F.lit(True)
    for k, n in zip(keys, names):
        cond = cond & (incoming[k] == target_keys[n])
    return (
        incoming.join(target_keys, cond, "left")
        .withColumn(out, F.when(F.col("__found").isNotNull(), F.lit(hit)).otherwise(F.lit(miss)))
        .drop(*names, "__found")
    )


def reconcile_snapshots(
    current: DataFrame,
    previous: DataFrame,
    key: str,
    columns: Sequence[str],
    carry: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Full outer join of two snapshots on ``key``, column by column.

    Each of ``columns`` takes today's value when non-NULL, else yesterday's.
    ``carry`` pairs ``(previous column, output name)`` bring yesterday-only
    columns forward. ``in_today``/``in_previous`` tell where the key occurs.
    """
    c = current.select(key, *columns).withColumn("__in_c", F.lit(True)).alias("c")
    p = previous.select(key, *columns, *[pc for pc, _ in carry]).withColumn("__in_p", F.lit(True)).alias("p")
    joined = c.join(p, F.col(f"c.{key}") == F.col(f"p.{key}"), "full_outer")
    out: list[Column] = [F.coalesce(F.col(f"c.{key}"), F.col(f"p.{key}")).alias(key)]
    out += [F.coalesce(F.col(f"c.{col}"), F.col(f"p.{col}")).alias(col) for col in columns]
    out += [F.col(f"p.{pc}").alias(name) for pc, name in carry]
    out += [
        F.col("c.__in_c").isNotNull().alias("in_today"),
        F.col("p.__in_p").isNotNull().alias("in_previous"),
    ]
    return joined.select(*out)
