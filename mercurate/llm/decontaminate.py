"""Find and remove passages of benchmark items in training documents.

The normalised words of all benchmark items go into one generalised suffix
automaton. Streaming a document's words through it gives, at every word, the
length of the longest passage ending there that some item also has. Every
occurrence of a window of item words is hit: ``window`` consecutive words, or
all words of a shorter item.
"""

from __future__ import annotations

import pickle
import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercurate.llm.common import fresh_name, text_function, written

#: Characters of benchmark items in one automaton (about 200 bytes each). A larger benchmark takes several passes.
AUTOMATON_CHARS = 300_000

#: ASCII letters and digits and all other alphabets' bytes stay, A-Z become small, the rest separates words.
_NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text in lower case (A-Z only), without ASCII punctuation."""
    return (text or "").encode().translate(_NORMAL).split()


def build_automaton(items: list[tuple[str, list[bytes]]], window: int) -> tuple:
    """Generalised suffix automaton of (item id, words) pairs.

    Returns, by state, the next states by word, the state of the longest
    shorter passage, the passage length, the items that have the last
    ``window`` words, and (words, items) of the short items that end the
    passage, longest first; then the window. State 0 is the empty passage.
    """
    steps, links, lengths, owners = [{}], [-1], [0], [set()]

    def state(step: dict, link: int, length: int) -> int:
        steps.append(step)
        links.append(link)
        lengths.append(length)
        owners.append(set())
        return len(steps) - 1

    def target(p: int, word: bytes) -> int:
        """The state for ``word`` after ``p`` that holds exactly the passage one word longer than ``p``'s."""
        q = steps[p][word]
        if lengths[q] == lengths[p] + 1:
            return q
        clone = state(dict(steps[q]), links[q], lengths[p] + 1)
        links[q] = clone
        while p >= 0 and steps[p].get(word) == q:
            steps[p][word] = clone
            p = links[p]
        return clone

    ends: dict[int, set] = {}
    for item, words in items:
        last = 0
        for word in words:
            if word in steps[last]:
                last = target(last, word)
            else:
                new, p = state({}, 0, lengths[last] + 1), last
                while p >= 0 and word not in steps[p]:
                    steps[p][word] = new
                    p = links[p]
                if p >= 0:
                    links[new] = target(p, word)
                last = new
            owners[last].add(item)
        if 0 < len(words) < window:
            ends.setdefault(last, set()).add(item)
    by_length = sorted(range(1, len(steps)), key=lengths.__getitem__)
    for s in reversed(by_length):
        owners[links[s]] |= owners[s]
    windows, short = [frozenset()] * len(steps), [()] * len(steps)
    for s in by_length:
        if lengths[links[s]] >= window:
            windows[s] = windows[links[s]]
        elif lengths[s] >= window:
            windows[s] = frozenset(owners[s])
        short[s] = short[links[s]]
        if s in ends:
            short[s] = ((lengths[s], frozenset(ends[s])), *short[s])
    return steps, links, lengths, windows, short, window


def find_passages(words: list[bytes], automaton: tuple) -> tuple[list[tuple[int, int]], set[str]]:
    """Merged (first word, end) ranges of ``words`` inside window occurrences, and the items they come from."""
    steps, links, lengths, windows, short, window = automaton
    spans, items, state, length = [], set(), 0, 0
    for end, word in enumerate(words, 1):
        following = steps[state].get(word)
        while following is None and state:
            state = links[state]
            length = lengths[state]
            following = steps[state].get(word)
        if following is None:
            continue
        state, length, size = following, length + 1, 0
        if length >= window:
            size = window
            items |= windows[state]
        for item_words, ids in short[state]:
            if item_words <= length:
                size = max(size, item_words)
                items |= ids
        if size:
            spans = joined(spans, end - size, end)
    return spans, items


_FOUND = "struct<n_words:bigint,spans:array<struct<first:bigint,end:bigint>>,items:array<string>>"


def joined(spans: list[tuple[int, int]], start: int, end: int) -> list[tuple[int, int]]:
    """Add a range that ends last to ordered ranges, merging those it touches."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))
    return spans


def _automata(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """Packed automata of about ``AUTOMATON_CHARS`` that together hold all items, as rows of ``part`` and ``packed``.

    Each is built in a task. Equal texts share a place.
    """
    rows = written(items.where(F.col(text_col).isNotNull()).groupBy(F.col(text_col).alias("text")).agg(
        F.collect_set(F.coalesce(F.col(id_col).cast("string"), F.lit(""))).alias("ids")), "items")
    parts = (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // AUTOMATON_CHARS + 1

    def build(own: pa.Table) -> pa.Table:
        automaton = build_automaton([(i, normal_words(r["text"])) for r in own.to_pylist() for i in r["ids"]], window)
        return pa.table({"part": own["part"][:1], "packed": pa.array([zstandard.compress(pickle.dumps(automaton))], pa.binary())})

    dealt = rows.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts)).cast("long"))
    return written(dealt.groupBy("part").applyInArrow(build, "part long, packed binary"), "automata")


def _passages(documents: DataFrame, packed: bytes, text_col: str, before: Column | None) -> Column:
    """Passages of one automaton's items in each text, joined with those found ``before``."""
    shared = documents.sparkSession.sparkContext.broadcast(packed)

    def start():
        automaton = pickle.loads(zstandard.decompress(shared.value))

        def work(rows: list) -> list:
            found = []
            for row in rows:
                text, earlier = row if isinstance(row, tuple) else (row, None)
                words = normal_words(text)
                spans, ids = find_passages(words, automaton)
                for other in earlier or ():
                    spans += [(span["first"], span["end"]) for span in other["spans"]]
                    ids.update(other["items"])
                merged: list[tuple[int, int]] = []
                for first, end in sorted(spans, key=lambda s: s[1]):
                    joined(merged, first, end)
                found.append({"n_words": len(words), "spans": [{"first": a, "end": b} for a, b in merged], "items": sorted(ids)})
            return found
        return work

    return text_function(start, _FOUND)(F.col(text_col), *([] if before is None else [before]))


def with_passages(documents: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", name: str = "passages") -> DataFrame:
    """Add the struct column ``name``: ``n_words``, ``spans`` and ``items`` found in each text.

    ``spans`` are ordered, separate ranges of words (first, end) inside
    occurrences of item windows; ``items`` are the ids as sorted strings, the
    empty string for items without an id. A null text has no words, and an
    empty benchmark is found nowhere. Repeated rows and all columns stay, but
    for one that is called ``name``.

    A large benchmark takes several automata and a pass over the texts for
    each. What a pass finds is written before the next begins, so that the
    driver and the tasks hold one automaton at a time.
    """
    automata = _automata(items, window, item_id_col, item_text_col)
    parts = [r["part"] for r in automata.select("part").collect()]
    key, before, found = fresh_name(documents, "text_key"), None, []
    digest = F.unhex(F.sha2(F.col(text_col), 256))
    for number, part in enumerate(parts, 1):
        packed = bytes(automata.where(F.col("part") == part).first()["packed"])
        if number < len(parts):
            hits = documents.select(digest.alias(key), _passages(documents, packed, text_col, None).alias("found"))
            found.append(written(hits.where(F.size("found.spans") > 0).dropDuplicates([key]), "passages"))
    if found:
        earlier = found[0]
        for more in found[1:]:
            earlier = earlier.union(more)
        before = fresh_name(documents, "earlier_passages")
        earlier = written(earlier.groupBy(key).agg(F.collect_list("found").alias(before)), "passages")
        documents = documents.withColumn(key, digest).join(earlier, key, "left").drop(key)
    if not parts:
        packed = zstandard.compress(pickle.dumps(build_automaton([], window)))
    found_now = _passages(documents, packed, text_col, None if before is None else F.col(before))
    return documents.withColumn(name, found_now).drop(*([before] if before else []))


def cut_passages(text: str, spans: list) -> str:
    """``text`` without the words in ``spans`` and what stands between them."""
    raw = text.encode()
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_NORMAL))]
    kept, at = [], 0
    for span in spans:
        kept.append(raw[at:places[span["first"]][0]])
        at = places[span["end"] - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def remove_contamination(documents: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5,
                         text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Cut benchmark passages from texts, and drop documents that consist of them.

    A document goes when more than ``max_coverage`` of its words lie in passages
    of the benchmark; other documents lose those passages and nothing else. Null
    and empty texts and repeated rows stay.
    """
    key, name = fresh_name(documents, "document_key"), fresh_name(documents, "passages")
    keyed = documents.withColumn(key, F.unhex(F.sha2(F.col(text_col), 256)))
    found = with_passages(keyed.select(key, F.col(text_col).alias("text")), items, window, "text", item_id_col, item_text_col, "found")
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    found = written(found.where(F.size("found.spans") > 0).select(key, F.struct(
        F.col("found.spans").alias("spans"), (hit > F.lit(max_coverage) * F.col("found.n_words")).alias("covered")).alias(name)).dropDuplicates([key]), "passages")
    cut = text_function(lambda: lambda rows: [cut_passages(t, s) if s else t for t, s in rows], "string")
    kept = keyed.join(found, key, "left").where(~F.coalesce(F.col(f"{name}.covered"), F.lit(False)))
    return kept.withColumn(text_col, cut(F.col(text_col), F.col(f"{name}.spans"))).select(documents.columns)
