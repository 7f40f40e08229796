"""Token counts of documents under a word-end BPE vocabulary.

Pre-tokens are held as ragged numpy arrays, and all of them are merged in
lockstep: in each step every word applies its own lowest-ranked pair. The
symbols left at the end are the tokens. Each distinct word is merged once per
task and remembered while it is in use.
"""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
import regex
from pyspark.sql import Column, SparkSession

from mercurate.llm.common import text_function

#: Distinct words whose counts a task remembers.
REMEMBERED = 400_000
#: Symbols that are merged together.
SYMBOLS = 1 << 20


def read_vocabulary(spark: SparkSession, path: str) -> dict:
    """The parts of a tokenizer file that counting needs: symbols, merges, split pattern, special strings.

    Only tokenizers that normalise to NFC and small letters, drop white space
    and mark word ends are supported; others raise ``ValueError``.
    """
    spec = json.loads("\n".join(row.value for row in spark.read.text(path, wholetext=True).toLocalIterator()))
    model, steps = spec["model"], [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
    splits = spec["pre_tokenizer"].get("pretokenizers", [{}])
    if steps != ["NFC", "Replace", "Lowercase"] or splits[0].get("behavior") != "Removed" or not model["end_of_word_suffix"]:
        raise ValueError("not a lower-case vocabulary with word ends")
    symbols = model["vocab"]
    pairs = [(symbols[a], symbols[b], symbols[a + b]) for a, b in map(_pair, model["merges"])]
    letters = byte_letters()
    end = model["end_of_word_suffix"]
    return {
        "pattern": splits[0]["pattern"]["Regex"],
        "special": [t["content"] for t in spec["added_tokens"]],
        "inner": np.array([symbols[c] for c in letters], np.int64),
        "last": np.array([symbols[c + end] for c in letters], np.int64),
        "pairs": np.array(pairs, np.int64).reshape(-1, 3),
    }


def _pair(merge: str | list[str]) -> list[str]:
    return merge.split(" ") if isinstance(merge, str) else merge


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next free one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairTable:
    """Finds the rank of adjacent symbol pairs, and the symbol they merge into."""

    def __init__(self, pairs: np.ndarray):
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.into = keys[order], order, pairs[:, 2]
        self.none = len(pairs)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        place = np.minimum(np.searchsorted(self.keys, keys), self.none - 1)
        return np.where(self.keys[place] == keys, self.ranks[place], self.none)


def merged_lengths(symbols: np.ndarray, sizes: np.ndarray, table: PairTable) -> np.ndarray:
    """Symbols left of each sequence when all its merges are done.

    ``symbols`` holds the sequences one after another, ``sizes`` their lengths
    (1 or more). In every step each sequence merges all places of its own
    lowest-ranked pair, from the left; finished sequences leave the array.
    """
    left, owner = sizes.copy(), np.repeat(np.arange(len(sizes)), sizes)
    ranks = np.full(len(symbols), table.none)
    inside = np.flatnonzero(owner[1:] == owner[:-1])
    ranks[inside] = table.rank(symbols[inside], symbols[inside + 1])
    while len(symbols):
        starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        best = np.minimum.reduceat(ranks, starts)
        spread = np.repeat(best, np.diff(np.append(starts, len(symbols))))
        alive = spread < table.none
        if not alive.all():
            symbols, owner, ranks, spread = symbols[alive], owner[alive], ranks[alive], spread[alive]
            if not len(symbols):
                break
        hits = np.flatnonzero(ranks == spread)
        # Of overlapping places, as in "aaa", every second one counts from the left.
        run = np.cumsum(np.concatenate(([True], np.diff(hits) > 1))) - 1
        hits = hits[(hits - hits[np.searchsorted(run, run)]) % 2 == 0]
        symbols[hits] = table.into[ranks[hits]]
        np.subtract.at(left, owner[hits], 1)
        stay = np.ones(len(symbols), dtype=bool)
        stay[hits + 1] = False
        place = np.cumsum(stay)[hits] - 1
        symbols, owner, ranks = symbols[stay], owner[stay], ranks[stay]
        changed = np.unique(np.concatenate((place, place[place > 0] - 1)))
        inside = changed[changed + 1 < len(symbols)]
        ranks[changed] = table.none
        inside = inside[owner[inside] == owner[inside + 1]]
        ranks[inside] = table.rank(symbols[inside], symbols[inside + 1])
    return left


def count_words(words: list[str], vocabulary: dict, table: PairTable) -> list[int]:
    """Tokens of each word, merged in groups of bounded size."""
    counts, group, size = [], [], 0
    for i, word in enumerate(words, 1):
        group.append(word.encode())
        size += len(group[-1])
        if size >= SYMBOLS or i == len(words):
            data = np.frombuffer(b"".join(group), np.uint8)
            sizes = np.fromiter(map(len, group), np.int64, len(group))
            symbols, ends = vocabulary["inner"][data], np.cumsum(sizes) - 1
            symbols[ends] = vocabulary["last"][data[ends]]
            counts += merged_lengths(symbols, sizes, table).tolist()
            group, size = [], 0
    return counts


def normalised(text: str) -> str:
    """NFC with each letter made small by itself (a final capital sigma too)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def token_count(text: Column, vocabulary: dict, spark: SparkSession) -> Column:
    """Number of tokens of each text; 0 for null and empty ones.

    The vocabulary's special strings count as one token each wherever they
    stand in a text; no tokens are added at its ends.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    def start():
        spec = shared.value
        table, known = PairTable(spec["pairs"]), {}
        find = regex.compile(spec["pattern"].replace(r"\s", r"\p{White_Space}")).findall
        special = re.compile("|".join(map(re.escape, sorted(spec["special"], key=len, reverse=True))) or r"(?!)")

        def work(texts: list) -> list[int]:
            if len(known) > REMEMBERED:
                known.clear()
            found, extra = [], []
            for text in texts:
                parts = special.split(text or "")
                extra.append(len(parts) - 1)
                words = find(normalised(parts[0])) if len(parts) == 1 else [w for p in parts for w in find(normalised(p))]
                found.append(words)
            new = list({w for words in found for w in words if w not in known})
            known.update(zip(new, count_words(new, spec, table)))
            return [n + sum(map(known.__getitem__, words)) for n, words in zip(extra, found)]
        return work

    return text_function(start, "bigint")(text)
