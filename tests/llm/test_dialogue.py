"""Conversation repair against trying all edits. All conversations are made up."""

import itertools
import random
import re

import pytest

from mercurate.llm import dialogue
from mercurate.llm.dialogue import Costs, repair_conversations


def brute_force(turns: list[tuple[str, str]], costs: Costs, insertions: int = 0) -> tuple[int, str]:
    """Cheapest edits over every choice for each (role initial, fault), with up to ``insertions`` new turns at each place."""
    options = []
    new = [("I" * n, "".join(r), n * costs.insert) for n in range(insertions + 1) for r in itertools.product("ua", repeat=n)]
    for role, fault in turns:
        extra = costs.truncated * (fault == "t")
        stay = [] if fault in "bd" else [("K", role, costs.keep + extra), *(("R", r, costs.rerole + extra) for r in "ua")]
        options += [new, [("D", "", costs.delete), *stay]]
    best = []
    for choice in itertools.product(*options, new):
        if re.fullmatch("(s?(ua)+)?", "".join(c[1] for c in choice)):
            best.append((sum(c[2] for c in choice), "".join(c[0] for c in choice)))
    return min(best)


@pytest.mark.parametrize("costs, insertions, length", [(Costs(), 0, 6), (Costs(insert=1), 1, 4), (Costs(0, 3, 3, 2, 4), 1, 4), (Costs(rerole=2, insert=2), 2, 3)])
def test_edits_are_the_cheapest_of_all(costs, insertions, length):
    chance = random.Random(1)
    for _ in range(40 if length > 3 else 15):
        turns = [(chance.choice("sua x"), chance.choice("--tbd")) for _ in range(chance.randint(1, length))]
        assert dialogue.cheapest(dialogue.parse([dialogue.turn_cell(r, f, costs) for r, f in turns])) == brute_force(turns, costs, insertions), turns


def expected(turns: list[tuple]) -> tuple:
    """Roles, faults, cost and edits of one conversation, from its rows in any order."""
    seen, faults = set(), ""
    turns = sorted(turns, key=lambda t: tuple((v is not None, v) for v in t))
    for _, role, text in turns:
        said = (text or "").rstrip(" \t\n\v\f\r")
        faults += "b" if not said else "d" if (role, text) in seen else "-" if said[-1] in ".!?" else "t"
        seen.add((role, text))
    roles = "".join((r or " ")[0] for _, r, _ in turns)
    cell = None
    for role, fault in zip(roles, faults):
        own = dialogue.turn_cell(role, fault, Costs())
        cell = own if cell is None else dialogue.combine(cell, own)
    return roles, faults, *dialogue.cheapest(cell)


@pytest.mark.parametrize("block_bytes", [4 << 20, 700])
def test_conversations_in_several_tasks_and_blocks(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(dialogue, "BLOCK_BYTES", block_bytes)
    chance = random.Random(2)
    said = ["Hello.", "Yes!", "What is it?", "and then", "", " \n", None, "É.", "ok"]
    rows = [(c, chance.choice([None, *range(12)]), chance.choice(["user", "assistant", "system", "tool", "", None]), chance.choice(said) if chance.random() < 0.5 else f"No {chance.random()}.")
            for c in [None, *range(40)] for _ in range(chance.randint(1, 9))]
    rows += [(50, t, "user" if t % 2 else "assistant", f"Turn {t}.") for t in range(900)] + [(51, 1, "user", "Again.")] * 30
    blocks = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(6)).collect()
    for conversation in {r[0] for r in rows}:
        own = sorted((b for b in blocks if b["id"] == conversation), key=lambda b: b["block"])
        assert all(b["blocks"] == len(own) for b in own)
        joined = ["".join(b[c] for b in own) for c in ("roles", "faults")] + [sum(b["cost"] for b in own), "".join(b["edits"] for b in own)]
        assert tuple(joined) == expected([r[1:] for r in rows if r[0] == conversation])
        kept = [t for b in own for t in b["turns"]]
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in kept))
        assert [t["edit"] for t in kept] == list(joined[3].replace("D", ""))
        assert all((t["turn"], t["text"]) in [(r[1], r[3]) for r in rows if r[0] == conversation] for t in kept)


def test_empty_table_has_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
