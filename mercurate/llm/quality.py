"""Quality rules whose cutoffs are controlled for the good documents they reject.

Fixed base rules reject documents that are too short or mostly repeat
themselves. Each further rule rejects documents whose measure exceeds a cutoff.
Cutoffs are chosen on labelled documents, separately for each stratum: a set of
cutoffs is allowed only if an exact binomial bound shows that its rules together
reject no more than a stated share of good documents. The allowed error is
divided among the strata.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercurate.llm.common import text_function, written

SYMBOLS = b"#*$%&|<>"
#: Cutoffs tried per rule, as shares of words: 0, 1/20, ... 19/20.
STEPS = 20

_MEASURES = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,n_lines:bigint,n_capital_words:bigint>"


def measure(text: str | None) -> dict[str, int]:
    """Counts over the words and lines of one text; all zero for a null or empty one.

    A repeated word lies in a three-word window that occurs twice or more in
    the text; a duplicate line has a word and equals an earlier line.
    """
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.split(None, 1)]
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    n_repeat = 0
    if len(counts) < len(windows):
        reached = 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                n_repeat += i + 3 - max(i, reached)
                reached = i + 3
    return {
        "n_words": len(words), "word_chars": len(b"".join(words).decode()),
        "n_symbols": len(raw) - len(raw.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": n_repeat, "n_lines": len(lines),
        "n_capital_words": sum(map(bytes.isupper, words)),
    }


def base_failed(m: str) -> Column:
    """Too short, or more than half of the words repeat."""
    return (F.col(f"{m}.n_words") < 50) | (100 * F.col(f"{m}.n_repeat_words") > 50 * F.col(f"{m}.n_words"))


def rules(m: str) -> dict[str, Column]:
    """Measures that grow as quality falls, as shares between 0 and 1."""
    words = F.greatest(F.col(f"{m}.n_words"), F.lit(1))
    return {
        "symbols": F.least(F.col(f"{m}.n_symbols") / words, F.lit(1.0)),
        "duplicate_lines": F.col(f"{m}.n_dup_lines") / F.greatest(F.col(f"{m}.n_lines"), F.lit(1)),
        "repeated_words": F.col(f"{m}.n_repeat_words") / words,
        "capital_words": F.col(f"{m}.n_capital_words") / words,
    }


def chance_of_so_few(rejected: int, total: int, share: float) -> float:
    """Exact binomial chance of at most ``rejected`` rejections among ``total`` if the true share is ``share``."""
    k = np.arange(1, rejected + 1)
    logs = np.concatenate(([0.0], np.cumsum(np.log((total - k + 1) / k * (share / (1 - share)))))) + total * np.log1p(-share)
    return float(min(1.0, np.exp(logs).sum()))


def choose_cutoffs(steps: np.ndarray, good: np.ndarray, bad: np.ndarray, other: np.ndarray, max_rejected: float, error: float) -> list[int] | None:
    """The best allowed set of cutoffs, one for each rule, in one stratum; None if no set is allowed.

    Each row of ``steps`` is a combination of the rules' steps; ``good``, ``bad``
    and ``other`` count its labelled and unlabelled documents. Documents above
    any cutoff are rejected. From no rejection on, the cutoff that rejects the
    most bad documents for the fewest unlabelled ones is lowered. As this order
    does not look at good documents, testing each set on them until the first
    that is not proven to reject at most ``max_rejected`` errs with probability
    ``error`` at most. The proven set that best tells bad from good documents
    wins, the mildest of equals.
    """
    cutoffs, rejected = [STEPS] * steps.shape[1], np.zeros(len(steps), bool)
    best, chosen = 0.0, None
    while True:
        tries = []
        for rule, now in enumerate(cutoffs):
            for cutoff in range(now):
                new = ~rejected & (steps[:, rule] > cutoff)
                if bad_new := int(bad[new].sum()):
                    tries.append((bad_new / (int(other[new].sum()) + 1), bad_new, cutoff, -rule))
        if not tries:
            return chosen
        _, _, cutoff, rule = max(tries)
        cutoffs[-rule] = cutoff
        rejected |= steps[:, -rule] > cutoff
        good_out = int(good[rejected].sum())
        if chance_of_so_few(good_out, int(good.sum()), max_rejected) > error:
            return chosen
        gain = bad[rejected].sum() / bad.sum() - good_out / good.sum()
        if gain > best:
            best, chosen = gain, list(cutoffs)


def quality_verdicts(
    documents: DataFrame, labels: DataFrame, max_rejected: float = 0.02, error: float = 0.05,
    id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang", good_col: str = "quality",
) -> DataFrame:
    """One row per document: ``id``, ``stratum``, ``measures``, ``base_failed`` and ``kept``.

    ``labels`` tells good (``good_col`` = 1) and bad (0) documents by
    ``id_col``. With probability 1 - ``error``, the rules together reject at
    most ``max_rejected`` of the good documents of every stratum that pass the
    base rules: each stratum gets an equal part of the error. A stratum with too
    few labels for that proof gets no cutoffs, so the base rules alone judge its
    documents.
    Documents without a stratum form their own. Null texts count as empty,
    which the base rules reject. Repeated rows each get a row; a document
    labelled both good and bad counts as both.
    """
    measured = text_function(lambda: lambda texts: [measure(t) for t in texts], _MEASURES)
    rows = written(documents.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
        measured(F.col(text_col)).alias("measures")).withColumn("base_failed", base_failed("measures")), "measures")
    steps = F.array(*(F.ceil(value * STEPS).cast("int") for value in rules("measures").values()))
    marks = labels.where(F.col(good_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col(good_col) == 1).cast("int").alias("good"), F.max(F.col(good_col) == 0).cast("int").alias("bad"))
    judged = rows.where(~F.col("base_failed")).join(marks, "id", "left").select("stratum", steps.alias("steps"), "good", "bad")
    counts = judged.groupBy("stratum", "steps").agg(
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.count_if(F.col("good").isNull()).alias("other"))
    counts = written(counts.groupBy("stratum").agg(F.collect_list(F.struct("steps", "good", "bad", "other")).alias("counts")).where(
        F.exists("counts", lambda c: c["good"] > 0) & F.exists("counts", lambda c: c["bad"] > 0)), "label_counts")
    part = error / max(counts.count(), 1)

    @F.arrow_udf("array<int>")
    def choose(strata: pa.Array) -> pa.Array:
        found = []
        for stratum in strata.to_pylist():
            columns = (np.array([c[name] for c in stratum]) for name in ("steps", "good", "bad", "other"))
            found.append(choose_cutoffs(*columns, max_rejected, part))
        return pa.array(found, pa.list_(pa.int32()))

    cutoffs = written(counts.select("stratum", choose("counts").alias("cutoffs")).where("cutoffs is not null"), "cutoffs")
    passed = ~F.coalesce(F.exists(F.zip_with(steps, "cutoffs", lambda s, c: s > c), lambda above: above), F.lit(False))
    return rows.join(cutoffs, "stratum", "left").select("id", "stratum", "measures", "base_failed", (~F.col("base_failed") & passed).alias("kept"))
