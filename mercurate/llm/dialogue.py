"""Repair conversations so that they can train a chat model.

A sound conversation is an optional system turn followed by pairs of a user's
and an assistant's turn. Each turn may be kept, given another role or deleted,
and empty turns may be inserted; the cheapest edits that give a sound
conversation win, and of equally cheap ones those whose initials come first.

The edits are found by interval parsing. The grammar has one symbol for every
pair of states of a conversation, with the rules "from p to q = from p to r,
then from r to q". A cell holds, for a span of turns, the least cost and edits
of each symbol, closed under insertion. Cells are combined bottom-up, span
length by span length. As these rules allow any state between two turns, a span
may be cut anywhere: one cut gives the same cell as trying them all, so long
conversations cost no more per turn than short ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from mercurate.llm.common import text_function, written

#: Bytes of text in a block. A conversation that is longer, or that lies in two tasks, takes several blocks.
BLOCK_BYTES = 4 << 20

#: States: at the start, and after a turn of the system, the user and the assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_SOUND = (_START, _ASSISTANT)
_SPACE = " \t\n\v\f\r"

#: A turn's first fault: without text, said before in the conversation, or without a closing mark.
BLANK, REPEATED, TRUNCATED, NONE = "b", "d", "t", "-"

#: Least cost and edits of each pair of states.
Cell = dict[tuple[int, int], tuple[int, str]]


class Costs(NamedTuple):
    """What each edit costs; ``truncated`` comes on top for a truncated turn that stays."""

    keep: int = 0
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two adjacent spans."""
    cell: Cell = {}
    for (start, middle), (cost, edits) in left.items():
        for (other, end), (more, further) in right.items():
            if middle == other:
                found = (cost + more, edits + further)
                if (start, end) not in cell or found < cell[start, end]:
                    cell[start, end] = found
    return cell


@lru_cache
def insertions(costs: Costs) -> Cell:
    """The cell of a span without turns: what can be inserted there."""
    cell = {(s, s): (0, "") for s in range(4)} | {(s, e): (costs.insert, "I") for (s, role), e in _NEXT.items() if role != "s"}
    while (larger := combine(cell, cell)) != cell:
        cell = larger
    return cell


@lru_cache
def turn_cell(initial: str, fault: str, costs: Costs) -> Cell:
    """The cell of one turn, closed under insertion before and after it."""
    cell = {(s, s): (costs.delete, "D") for s in range(4)}
    if fault not in (BLANK, REPEATED):
        extra = costs.truncated if fault == TRUNCATED else 0
        for (start, role), end in _NEXT.items():
            choices = [(costs.keep + extra, "K")] if role == initial else []
            choices += [(costs.rerole + extra, "R")] if role != "s" else []
            if choices:
                cell[start, end] = min(choices)
    return combine(combine(insertions(costs), cell), insertions(costs))


def parse(cells: list[Cell]) -> Cell:
    """The cell of the whole span, from those of its parts in order."""
    while len(cells) > 1:
        cells = [combine(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and edits of the cheapest sound conversation."""
    return min(cell[_START, end] for end in _SOUND if (_START, end) in cell)


def edited(turns: list[dict], edits: str, state: int) -> list[dict]:
    """The turns that stay or are new, from a state on."""
    kept, at = [], 0
    for edit in edits:
        turn = {"turn": None, "role": None, "text": ""} if edit == "I" else turns[at]
        at += edit != "I"
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else "assistant" if state == _USER else "user"
        state = _NEXT[state, role[0]]
        kept.append({"turn": turn["turn"], "role": role, "text": turn["text"], "edit": edit})
    return kept


def fault_of(text: str | None, again: bool) -> str:
    """A turn's first fault."""
    said = (text or "").rstrip(_SPACE)
    return BLANK if not said else REPEATED if again else NONE if said[-1] in ".!?" else TRUNCATED


def _bounded(turns: Iterable[dict]) -> Iterator[list[dict]]:
    """Turns in lists of about ``BLOCK_BYTES`` of text."""
    part, size = [], 0
    for turn in turns:
        part.append(turn)
        size += len(turn["text"] or "") + 100
        if size > BLOCK_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _block(turns: list[dict], costs: Costs, whole: bool) -> dict:
    """A block of turns, with its edits if it is a whole conversation, else with its cell."""
    roles, faults = "".join((t["role"] or " ")[0] for t in turns), "".join(t["fault"] for t in turns)
    cell = parse([turn_cell(role, fault, costs) for role, fault in zip(roles, faults)])
    block = {"id": turns[0]["id"], "block": turns[0]["place"], "roles": roles, "faults": faults, "turns": turns}
    if whole:
        cost, edits = cheapest(cell)
        return block | {"blocks": 1, "state": _START, "cost": cost, "edits": edits}
    return block | {"cell": [{"start": s, "end": e, "cost": c, "edits": a} for (s, e), (c, a) in cell.items()]}


def cut(turns: Iterable[dict], costs: Costs) -> Iterator[dict]:
    """Blocks of a task's turns, which come in order.

    The first and the last conversation may go on in another task, and a long
    one takes several blocks. These are left open; all others are solved here.
    """
    held, whole = [], False
    for number, (_, own) in enumerate(groupby(turns, itemgetter("id"))):
        if held:
            yield _block(held, costs, whole)
        held, whole = [], number > 0
        for part in _bounded(own):
            if held:
                yield _block(held, costs, False)
                whole = False
            held = part
    if held:
        yield _block(held, costs, False)


def solve(blocks: Iterable[dict]) -> Iterator[dict]:
    """State before, cost and edits of each block of open conversations, which come in order."""
    for _, own in groupby(blocks, itemgetter("id")):
        parts = [(b["block"], {(c["start"], c["end"]): (c["cost"], c["edits"]) for c in b["cell"]}) for b in own]
        edits = cheapest(parse([cell for _, cell in parts]))[1]
        state, at = _START, 0
        for number, (block, cell) in enumerate(parts, 1):
            fits = [(len(e), end, cost, e) for (start, end), (cost, e) in cell.items() if start == state and edits.startswith(e, at)]
            length, end, cost, part = max(fits) if number == len(parts) else min(fits)
            yield {"block": block, "blocks": len(parts), "state": state, "cost": cost, "edits": part}
            state, at = end, at + length


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in record batches of a few blocks' size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(t["text"] or "") + 100 for t in row.get("turns", ()))
        if size > BLOCK_BYTES or len(held) > 5000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def repair_conversations(turns: DataFrame, costs: Costs = Costs(), id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Conversations in blocks of turns, each with the edits that repair it.

    ``id``, ``block`` (rising within a conversation) and ``blocks`` (of the
    conversation; nearly always 1), ``roles`` and ``faults`` (a letter for each
    turn that came in), ``cost``, ``edits`` (K kept, R other role, D deleted, I
    inserted) and the repaired ``turns`` with their turn, role, text and edit.
    The cost of a conversation is that of its blocks, and so are its edits.

    Turns are ordered by number, missing ones first, then by role and text.
    Blank turns (null, empty or only white space) and turns whose role and text
    came before in the conversation are always deleted. Roles count by their
    first letter; a missing or unknown role is changed or deleted. Rows without
    a conversation id form one conversation. An empty table gives an empty result.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    rows = rows.withColumn("said", F.unhex(F.sha2(F.to_json(F.struct("id", "role", "text")), 256)))
    first, last = F.min(F.struct("turn")).alias("first"), F.max(F.struct("turn")).alias("last")
    again = written(rows.groupBy("said").agg(first, last).where(~F.col("first").eqNullSafe(F.col("last"))).select("said", "first"), "said_again")
    rows = rows.join(again, "said", "left").withColumn("again", F.col("first").isNotNull() & ~F.struct("turn").eqNullSafe(F.col("first")))
    order = ["id", "turn", "role", F.left("text", F.lit(64)), "said"]
    rows = rows.repartitionByRange(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    rows = rows.select("id", "turn", "role", "text", "said", "again", F.monotonically_increasing_id().alias("place"))

    kept = StructType([rows.schema["turn"], *StructType.fromDDL("role string, text string")])
    solution = "blocks int, state int, cost long, edits string"
    schema = StructType([rows.schema["id"], *StructType.fromDDL("block long, roles string, faults string"), *StructType.fromDDL(solution),
                         *StructType.fromDDL("cell array<struct<start:int,end:int,cost:bigint,edits:string>>"),
                         StructField("turns", StructType.fromDDL(f"x array<{kept.simpleString()}>")["x"].dataType)])
    arrow, solved = to_arrow_schema(schema), to_arrow_schema(StructType.fromDDL(f"block long, {solution}"))

    def marked(rows: Iterable[dict]) -> Iterator[dict]:
        before = None
        for row in rows:
            said = row["turn"], row["said"]
            yield row | {"fault": fault_of(row["text"], row["again"] or said == before)}
            before = said

    blocks = written(rows.mapInArrow(lambda batches: _batches(cut(marked(_rows(batches)), costs), arrow), schema), "conversation_blocks")
    cells = blocks.where("cell is not null").select("id", "block", "cell").repartition("id").sortWithinPartitions("id", "block")
    choices = cells.mapInArrow(lambda batches: _batches(solve(_rows(batches)), solved), f"block long, {solution}")
    opened = blocks.where("cell is not null").drop("blocks", "state", "cost", "edits").join(choices, "block")
    both = blocks.where("cell is null").unionByName(opened)

    def start() -> Callable[[list], list]:
        return lambda rows: [edited(turns, edits, state) for edits, state, turns in rows]

    result = f"array<struct<turn:{kept['turn'].dataType.simpleString()},role:string,text:string,edit:string>>"
    repaired = text_function(start, result)(F.col("edits"), F.col("state"), F.col("turns"))
    return both.select("id", "block", "blocks", "roles", "faults", "cost", "edits", repaired.alias("turns"))
