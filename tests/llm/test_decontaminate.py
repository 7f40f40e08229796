"""Benchmark passages against looking for every window everywhere. All texts are made up."""

import random

import pytest

from mercurate.llm import decontaminate
from mercurate.llm.decontaminate import normal_words, with_passages


@pytest.mark.parametrize("chars", [300_000, 60])
def test_passages_equal_a_plain_search(spark, monkeypatch, chars):
    monkeypatch.setattr(decontaminate, "AUTOMATON_CHARS", chars)
    chance, window = random.Random(8), 4
    texts = [" ".join(chance.choices("abcÉ", k=chance.randint(0, 25))) for _ in range(300)] + [None, "", "a b", "A,b"]
    items = [(f"i{k}", " ".join(chance.choices("abcÉ", k=chance.randint(0, 7)))) for k in range(25)] + [("i2", "a a a a"), (None, "c c c"), ("n", None)]
    expected = []
    for text in texts:
        words, hit, found = normal_words(text), set(), set()
        for item, item_text in items:
            own = normal_words(item_text)
            for size in {min(window, len(own))} - {0}:
                for k in range(len(own) - size + 1):
                    for at in range(len(words) - size + 1):
                        if words[at:at + size] == own[k:k + size]:
                            hit |= set(range(at, at + size))
                            found.add(item or "")
        expected.append((text, 7, len(words), sorted(hit), sorted(found)))
    docs = spark.createDataFrame([(t, 7) for t in texts], "text string, text_key int").repartition(3)
    rows = with_passages(docs, spark.createDataFrame(items, "item_id string, text string"), window).collect()
    got = [(r["text"], r["text_key"], r["passages"]["n_words"], [w for s in r["passages"]["spans"] for w in range(s["first"], s["end"])],
            r["passages"]["items"]) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)
