"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint is 64 bits wide; two documents are near-duplicates when their
fingerprints differ in few bits. Candidates are found with the pigeonring
principle: cut the ring of bits into one segment more than the allowed
distance. If the whole ring differs in at most ``d`` bits, then from some
segment on, every chain of consecutive segments stays within its proportional
share of ``d``: the first segment is equal, the first two differ in at most one
bit, the first three in at most two, and so on. The first three segments of
such a chain give the join keys; the rest of the chain prunes candidates before
the full Hamming distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercurate.llm.common import fresh_name, text_function, text_key, written
from mercurate.llm.graph import components

#: Fingerprints compared with each other in one group; larger groups are split into pairs of blocks.
BLOCK = 4096
#: Shingles whose bits are counted at once.
SHINGLES = 1 << 16
#: Seed of the shingle hash.
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as an unsigned 64-bit number; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    hashed = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.array([hashed(joined[s:e], SEED) for s, e in spans], dtype=">u8")
    ones = sum(np.unpackbits(hashes[i:i + SHINGLES].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), SHINGLES))
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``text_hash`` and ``fingerprint`` (the 64 bits as a signed long)."""
    def start():
        def work(texts: list) -> pa.Array:
            bits = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            return pa.array(bits.view(np.int64))
        return work

    return documents.select(*text_key(id_col, text_col), text_function(start, "long")(F.col(text_col)).alias("fingerprint"))


def ring_segments(max_distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the segments of the ring, one more than ``max_distance``."""
    edges = [64 * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _bits(low: int, width: int) -> Column:
    return F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))


def chain_keys(max_distance: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each join key: the segment its chain starts at, and the bit ranges that must be equal.

    Of a chain's second segment one half is equal, as only one bit may differ.
    Second and third together differ in two bits at most: either both halves of
    the second are equal, or one half of each.
    """
    ring, keys = ring_segments(max_distance), []
    for i, first in enumerate(ring):
        halves = []
        for low, width in (ring[(i + k) % len(ring)] for k in (1, 2)):
            halves.append([(low, width // 2), (low + width // 2, width - width // 2)])
        second, third = halves
        if len(ring) < 3:
            keys += [(i, [first, half]) for half in second]
        else:
            keys += [(i, [first, *second]), *((i, [first, a, b]) for a in second for b in third)]
    return keys


def near_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits of each other.

    ``distinct`` has one row per fingerprint. Within a group of candidates only
    a spanning forest is returned, never all pairs.
    """
    if not 1 <= max_distance <= 15:
        raise ValueError("max_distance must be between 1 and 15 bits")
    ring, combos = ring_segments(max_distance), chain_keys(max_distance)
    keyed = []
    for _, parts in combos:
        value = F.lit(0).cast("long")
        for low, width in parts:
            value = F.shiftleft(value, width).bitwiseOR(_bits(low, width))
        keyed.append(value)
    keys = distinct.select("fingerprint", F.posexplode(F.array(*keyed)).alias("combo", "key"))
    large = written(keys.groupBy("combo", "key").count().where(F.col("count") > BLOCK), "large")
    keys = keys.join(large, ["combo", "key"], "left")
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    keys = keys.select("combo", "key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    keys = keys.select("combo", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    masks = np.array([[sum(((1 << w) - 1) << low for low, w in (ring[(start + k) % len(ring)] for k in range(length)))
                       for length in range(2, len(ring) + 1)] for start, _ in combos], dtype=np.uint64)

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for combo, edges, members in _sorted_groups(batches):
            sizes = np.diff(edges)
            pairs = edges[:-1][sizes == 2]
            a, b = members[pairs], members[pairs + 1]
            near = np.ones(len(pairs), dtype=bool)
            for level, mask in enumerate(masks[combo[pairs]].T):
                near &= np.bitwise_count((a ^ b) & mask) <= level + 1
            links = [(a[near], b[near])]
            for start, end in zip(edges[:-1][sizes > 2].tolist(), edges[1:][sizes > 2].tolist()):
                links.append(spanning_links(members[start:end], masks[combo[start]]))
            left, right = (np.concatenate(side).view(np.int64) for side in zip(*links))
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["a", "b"])

    group = ["combo", "key", "low", "high"]
    return keys.repartition(*group).sortWithinPartitions(*group).mapInArrow(link, "a long, b long")


def _sorted_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """From rows sorted by group: combos, group borders and fingerprints, with no group cut by a batch."""
    rest: list[np.ndarray] | None = None
    for batch in batches:
        columns = [batch[c].to_numpy(zero_copy_only=False) for c in ("combo", "key", "low", "high", "fingerprint")]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        changed = np.zeros(len(columns[0]), dtype=bool)
        for c in columns[:4]:
            changed[1:] |= c[1:] != c[:-1]
        edges = np.concatenate(([0], np.flatnonzero(changed)))
        yield columns[0], edges, columns[4].view(np.uint64)
        rest = [c[edges[-1]:] for c in columns]
    if rest is not None:
        yield rest[0], np.array([0, len(rest[0])]), rest[4].view(np.uint64)


def spanning_links(members: np.ndarray, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the members whose differences stay within the chain's budgets.

    ``masks`` holds the bits of growing chains: two segments with one allowed
    difference, three with two, and so on. The last covers all 64 bits, so it
    is the full Hamming check. Each member reached is compared only with those
    not reached yet.
    """
    left, right, waiting = [], [], members
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            node = reached.pop()
            near = np.arange(len(waiting))
            for level, mask in enumerate(masks):
                near = near[np.bitwise_count((waiting[near] ^ node) & mask) <= level + 1]
                if not len(near):
                    break
            if len(near):
                found = waiting[near]
                left.append(np.full(len(found), node, dtype=np.uint64))
                right.append(found)
                reached.extend(found)
                waiting = np.delete(waiting, near)
    none = np.empty(0, dtype=np.uint64)
    return np.concatenate(left or [none]), np.concatenate(right or [none])


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document: ``id``, ``text_hash``, ``fingerprint``, ``root`` and ``component``.

    ``component`` is the smallest id among all documents linked to this one,
    directly or through others; itself for a document without links. Texts
    without words share fingerprint 0. Missing ids count as larger than any
    other, so a component is null only if none of its documents has an id.
    ``root`` is the smallest fingerprint of the component.
    Repeated rows each get their row. An empty table gives an empty result.
    """
    rows = written(fingerprints(documents, shingle_words, id_col, text_col), "fingerprints")
    classes = written(rows.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "classes")
    roots = written(components(near_links(classes.select("fingerprint"), max_distance)), "roots")
    linked = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    least = linked.groupBy("root").agg(F.min("least_id").alias("component"))
    groups = written(linked.join(least, "root").select("fingerprint", "root", "component"), "groups")
    return rows.join(groups, "fingerprint").select("id", "text_hash", "fingerprint", "root", "component")


def one_per_group(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id, with all its columns.

    Documents without an id are kept only if their group has no other. Of
    repeated rows one stays.
    """
    rows = near_duplicate_groups(documents, shingle_words, max_distance, id_col, text_col)
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")).alias("first")
    key = fresh_name(documents, "document_key")
    kept = written(rows.groupBy("root").agg(first).select(F.struct("first.id", "first.text_hash").alias(key)), "kept")
    keyed = documents.withColumn(key, F.struct(*text_key(id_col, text_col)))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
