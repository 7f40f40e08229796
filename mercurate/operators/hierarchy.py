"""Iterative graph work on an adjacency list of ``(id, parent)`` rows.

All loops are bounded by the data: each round is a join of a shrinking
frontier with the graph, its result is checkpointed to cut lineage (and to
survive executor loss), and the loop stops when a round changes nothing.
The driver only sees counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurate.functions.rules import chain_label
from mercurate.operators.sizing import materialize


def propagate_levels(
    nodes: DataFrame,
    id_col: str,
    parent_col: str,
    label_col: str,
    first_level: str = "Chain_L1",
    rounds: int | None = 5,
) -> DataFrame:
    """Give unlabelled parents of level-n rows level n+1, round by round.

    Rows labelled ``first_level`` start the frontier. In each round, a row
    whose label is still NULL and that is the parent of a frontier row gets
    the next level; it becomes the next frontier. Labels never change once
    set, so every row gets the *shortest* distance to a level-1 row through
    rows that were NULL. ``rounds=None`` continues until a round labels
    nothing; cycles end because labelled rows leave the candidates.
    """
    nodes = materialize(nodes)
    remaining = materialize(nodes.where(F.col(label_col).isNull()).select(id_col))
    frontier = nodes.where(F.col(label_col) == first_level).select(parent_col)
    levels: DataFrame | None = None
    level = 1
    while rounds is None or level <= rounds:
        parents = frontier.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("__p")).distinct()
        new = materialize(remaining.join(parents, remaining[id_col] == parents["__p"], "left_semi"))
        if new.isEmpty():
            break
        level += 1
        step = new.select(F.col(id_col).alias("__lid"), F.lit(level).alias("__level"))
        levels = step if levels is None else levels.unionByName(step)
        remaining = remaining.join(new, id_col, "left_anti")
        if level % 4 == 0:
            remaining = materialize(remaining)
        frontier = nodes.join(new, id_col, "left_semi").select(parent_col)
    if levels is None:
        return nodes
    joined = nodes.join(levels, nodes[id_col] == levels["__lid"], "left")
    return joined.select(
        *[
            F.coalesce(F.col(label_col), chain_label(F.col("__level"))).alias(c) if c == label_col else F.col(c)
            for c in nodes.columns
        ]
    )


def _successors(edges: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """``(id, next)``: the parent when it is itself a node, else NULL (a top)."""
    ids = edges.select(F.col(id_col).alias("__known")).distinct()
    linked = edges.join(ids, edges[parent_col] == ids["__known"], "left")
    return linked.select(F.col(id_col).alias("id"), F.col("__known").alias("next"))


def resolve_tops(edges: DataFrame, id_col: str, parent_col: str) -> tuple[DataFrame, DataFrame]:
    """Follow parent links to the top by pointer doubling.

    Returns ``(resolved, unresolved)``. ``resolved`` has ``id, top, depth``
    for every node whose path ends; ``unresolved`` has ``id, ptr`` for nodes
    whose path revisits a node (on a cycle or leading into one), ``ptr``
    being some node ``2^k`` steps ahead. Each round doubles the distance a
    pointer covers, so ``log2(depth)`` rounds suffice; a round that resolves
    no node proves the rest are cyclic, because the nearest unresolved node
    always points at a resolved one.
    """
    nxt = _successors(edges, id_col, parent_col)
    state = materialize(
        nxt.select(
            "id",
            F.coalesce("next", "id").alias("ptr"),
            F.when(F.col("next").isNull(), 0).otherwise(1).alias("dist"),
            F.col("next").isNull().alias("done"),
        )
    )
    resolved = state.where("done")
    active = state.where(~F.col("done"))
    while not active.isEmpty():
        look = state.select(
            F.col("id").alias("__id"), F.col("ptr").alias("__ptr"),
            F.col("dist").alias("__dist"), F.col("done").alias("__done"),
        )
        stepped = active.join(look, active["ptr"] == look["__id"], "inner").select(
            "id",
            F.col("__ptr").alias("ptr"),
            (F.col("dist") + F.col("__dist")).alias("dist"),
            F.col("__done").alias("done"),
        )
        stepped = materialize(stepped)
        newly = stepped.where("done")
        if newly.isEmpty():
            break
        # Unions of materialised pieces: each round adds one scan, not a recomputation.
        resolved = resolved.unionByName(newly)
        active = stepped.where(~F.col("done"))
        state = resolved.unionByName(active)
    tops = resolved.select("id", F.col("ptr").alias("top"), F.col("dist").alias("depth"))
    return tops, active.select("id", "ptr")


def cycle_members(unresolved: DataFrame) -> DataFrame:
    """Ids lying on a cycle, from the unresolved pointers of :func:`resolve_tops`.

    In a graph where every node has one successor, the image of ``f^t``
    shrinks as ``t`` grows until it is exactly the set of cycle nodes, and
    once two doublings give the same image it no longer changes.
    """
    state = unresolved
    image = materialize(state.select(F.col("ptr").alias("id")).distinct())
    size = image.count()
    while size:
        look = state.select(F.col("id").alias("__id"), F.col("ptr").alias("__ptr"))
        state = materialize(state.join(look, state["ptr"] == look["__id"], "inner").select("id", F.col("__ptr").alias("ptr")))
        image = materialize(state.select(F.col("ptr").alias("id")).distinct())
        new_size = image.count()
        if new_size == size:
            break
        size = new_size
    return image


def ancestor_paths(edges: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """``(id, path, in_cycle)``: every node's ids upwards, itself first, each once.

    A path ends at a top, or where the next parent is already in it
    (``in_cycle``). Each round appends the path that the node at the end points
    to, so paths double in length and ``log2(depth)`` rounds suffice. After a
    path has come back to a node it only repeats itself: keeping the first of
    each id gives the whole path.
    """
    state = materialize(
        _successors(edges, id_col, parent_col).select(
            "id", F.array("id").alias("path"), F.coalesce(F.col("next") == F.col("id"), F.lit(False)).alias("in_cycle"),
            F.when(F.col("next") != F.col("id"), F.col("next")).alias("next"),
        )
    )
    complete, active = state.where("next IS NULL"), state.where("next IS NOT NULL")
    while not active.isEmpty():
        ahead = state.select(*[F.col(c).alias(f"__{c}") for c in ("id", "path", "in_cycle", "next")])
        joined = active.join(ahead, active["next"] == ahead["__id"], "inner").select(
            "id", F.concat("path", "__path").alias("walked"), "__in_cycle", "__next"
        ).withColumn("path", F.array_distinct("walked"))
        repeats = (F.size("path") < F.size("walked")) | F.coalesce(F.array_contains("path", F.col("__next")), F.lit(False))
        stepped = materialize(
            joined.withColumn("in_cycle", F.col("__in_cycle") | repeats).select(
                "id", "path", "in_cycle", F.when(~F.col("in_cycle"), F.col("__next")).alias("next")
            )
        )
        complete = complete.unionByName(stepped.where("next IS NULL"))
        active = stepped.where("next IS NOT NULL")
        state = complete.unionByName(active)
    return complete.select("id", "path", "in_cycle")
