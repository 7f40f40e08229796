"""Cross-entropy differences against plain counting. All texts are made up."""

import math
import random
from collections import Counter

import pytest

from mercurate.llm import lm_score
from mercurate.llm.lm_score import CONTEXT, SMOOTHING, cross_entropy_difference


def ngrams(text: str | None) -> list[bytes]:
    data = bytes(CONTEXT) + (text or "").encode()
    return [data[i:i + CONTEXT + 1] for i in range(len(data) - CONTEXT)]


def plain_losses(texts: list, wanted: set) -> dict:
    """Bits per token of each text in both models, counted anew without the text itself."""
    scale = sum(len(ngrams(texts[i])) for i in wanted) / sum(map(len, map(ngrams, texts)))
    found = {}
    for i, text in enumerate(texts):
        losses = []
        for members, factor in ((wanted, 1), (range(len(texts)), scale)):
            counts = Counter(g for k in members if k != i for g in ngrams(texts[k]))
            contexts = Counter()
            for g, n in counts.items():
                contexts[g[:-1]] += n
            losses.append(sum(-math.log2((counts[g] * factor + SMOOTHING) / (contexts[g[:-1]] * factor + 256 * SMOOTHING)) for g in ngrams(text)))
        found[i] = [loss / len(ngrams(text)) if text else None for loss in losses]
    return found


@pytest.mark.parametrize("piece", [1 << 20, 100])
def test_losses_equal_counting_without_the_text_itself(spark, monkeypatch, piece):
    monkeypatch.setattr(lm_score, "PIECE", piece)
    chance = random.Random(4)
    texts = [None, "", "a", "é😀", "aaaaaaaa" * 20] + [" ".join(chance.choices(["blue", "sky", "red", "é", "rain"], k=chance.randint(1, 30))) for _ in range(25)]
    wanted = {2, 4, *range(5, 15)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["id"]: [r["target_loss"], r["background_loss"]] for r in cross_entropy_difference(docs, docs.where(docs.doc_id.isin(wanted))).collect()}
    expected = plain_losses(texts, wanted)
    assert got.keys() == expected.keys()
    assert all(g == pytest.approx(e) for i in got for g, e in zip(got[i], expected[i]))


def test_chosen_and_other_wanted_documents_score_alike(spark):
    chance = random.Random(6)
    words = {kind: ["".join(chance.choices("abcdefghijklmnop", k=6)) for _ in range(150)] for kind in ("good", "bad")}
    rows = [(i, " ".join(chance.choices(words["good" if i % 2 else "bad"], k=60))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r["id"]: r["difference"] for r in cross_entropy_difference(docs, docs.where("doc_id % 4 = 1")).collect()}

    def median(keep) -> float:
        ordered = sorted(s for i, s in scores.items() if keep(i))
        return ordered[len(ordered) // 2]

    chosen, others, bad = median(lambda i: i % 4 == 1), median(lambda i: i % 4 == 3), median(lambda i: i % 2 == 0)
    assert abs(chosen - others) < 0.05 * (bad - others) and max(scores[i] for i in scores if i % 2) < min(scores[i] for i in scores if not i % 2)
