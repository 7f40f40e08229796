"""Ranked search against scoring every document. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from mercurate.llm import search


def score_all(documents: list, queries: list, top: int) -> list[tuple]:
    """Every document's score for every query, by the plain formula."""
    def words(text: str | None) -> list[str]:
        return [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counts = [(i, Counter(words(t))) for i, t in documents if words(t)]
    size, total = len(counts), sum(c.total() for _, c in counts)
    holders = Counter(w for _, c in counts for w in c)
    result = []
    for query, text in queries:
        scored = []
        for i, c in counts:
            m = 100 - 90 + (90 * c.total() * size) // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * holders[w] + 1))) * ((1000000000 * c[w]) // (1000 * c[w] + 8 * m))
                        for w in set(words(text)) if c[w])
            if score > 0:
                scored.append((-score, i is None, i))
        result += [(query, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result, key=str)


@pytest.mark.parametrize("query_bytes, bucket", [(8 << 20, 2048), (200, 7)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, query_bytes, bucket):
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(search, "BUCKET", bucket)
    monkeypatch.setattr(search, "FIRST_SHARE", 0.1)
    chance = random.Random(3)
    vocabulary = [f"w{int(chance.paretovariate(0.7)) % 500}" for _ in range(3000)] + ["É", "é", "Σ", "A-b"]
    documents = [(i, " ".join(chance.choices(vocabulary, k=chance.randint(1, 120)))) for i in range(1500)]
    documents += [(None, documents[5][1]), (None, None), (1500, ""), (1501, "..."), (5, documents[5][1]), (1502, documents[5][1] * 400)]
    documents += [(2000 - i, documents[6][1]) for i in range(40)]
    queries = [(i, " ".join(chance.choices(vocabulary, k=chance.randint(1, 30)))) for i in range(25)]
    queries += [(25, documents[5][1]), (26, documents[6][1].upper()), (27, None), (28, "unheard"), (None, "w1 w2 É")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, words string").repartition(5)
    found = search.search(docs, spark.createDataFrame(queries, "item_id long, text string"), top=10)
    assert sorted(map(tuple, found.collect()), key=str) == score_all(documents, queries, 10)


def test_empty_tables_find_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id int, text string"), spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in search.search(docs, items).collect()] == score_all([(1, "a b")], [("q", "a")], 10)
