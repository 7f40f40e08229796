"""Find licence notices, licence names and copyright statements in texts.

Ordered signature rules (see ``license_rules``) are run over each text's words.
A rule is tried only if the text has one of its keywords, so that most texts
cost no more than being split into words. What a rule finds is dropped if it
lies within something that a stronger rule found, or an equally strong one
found at greater length: "general public license" within "GNU General Public
License, version 3" says nothing new.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurate.llm.common import text_function, text_key
from mercurate.llm.license_rules import Rule, license_rules
from mercurate.llm.words import plain_words

#: How sure a text's licence is, by the strength of the strongest rule that found something.
CONFIDENCE = (0.3, 0.6, 0.9, 1.0)

_MATCH = "struct<label:string,strength:int,first_word:bigint,end_word:bigint,always:boolean>"


def without_contained(found: Iterable[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Drop (start, end, strength, rule) where another one of at least that strength covers it.

    Of equal spans the stronger stays, then that of the earlier rule. Spans that
    only overlap both stay.
    """
    kept, reach = [], [-1] * len(CONFIDENCE)
    for match in sorted(found, key=lambda m: (m[0], -m[1], -m[2], m[3])):
        _, end, strength, _ = match
        if max(reach[strength:]) < end:
            kept.append(match)
        reach[strength] = max(reach[strength], end)
    return kept


def matcher(rules: list[Rule]) -> Callable[[str | None], dict]:
    """A function that finds the places of ``rules`` in a text, in order, as positions of words."""
    by_keyword = defaultdict(set)
    for number, rule in enumerate(rules):
        for keyword in rule.keywords:
            by_keyword[keyword].add(number)
    keywords = frozenset(by_keyword)

    def find(text: str | None) -> dict:
        words = plain_words(text)
        present = keywords.intersection(words)
        if not present:
            return {"n_words": len(words), "matches": []}
        line = b" %b " % b" ".join(words)
        ruled, always = [], []
        for number in sorted(set().union(*(by_keyword[k] for k in present))):
            rule = rules[number]
            into = always if rule.always else ruled
            into += [(m.start(), m.end(), rule.strength, number) for m in rule.pattern.finditer(line)]
        matches, at, before = [], 0, 0
        for start, end, strength, number in sorted(without_contained(ruled) + always):
            before, at = before + line.count(b" ", at, start), start
            matches.append({"label": rules[number].label, "strength": strength, "first_word": before - 1,
                            "end_word": before + line.count(b" ", start, end), "always": rules[number].always})
        return {"n_words": len(words), "matches": matches}

    return find


def find_licenses(documents: DataFrame, rules: list[Rule] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``text_hash``, ``n_words``, ``matches`` and ``confidence`` (0 to 1).

    A match has the rule's ``label`` and ``strength``, its first word and the
    word after its last, counted from 0, and whether the rule's places are
    reported ``always``, covered or not. Null and empty texts have no words
    and no matches; repeated rows each get a row.
    """
    def start() -> Callable[[list], list]:
        find = matcher(license_rules() if rules is None else rules)
        return lambda texts: [find(t) for t in texts]

    scan = text_function(start, f"struct<n_words:bigint,matches:array<{_MATCH}>>")
    strongest = F.array_max(F.transform("matches", lambda m: m["strength"]))
    sure = F.coalesce(F.element_at(F.array(*map(F.lit, CONFIDENCE)), strongest + 1), F.lit(0.0))
    found = documents.select(*text_key(id_col, text_col), scan(F.col(text_col)).alias("found"))
    return found.select("id", "text_hash", "found.*").withColumn("confidence", sure)
