"""Licence signatures against a plain search, and how overlapping finds are resolved. All texts are made up."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mercurate.llm import queries
from mercurate.llm.license_rules import PHRASES, license_rules
from mercurate.llm.licenses import find_licenses, matcher, without_contained


def labels(text: str) -> list[str]:
    return [m["label"] for m in matcher(license_rules())(text)["matches"] if not m["always"]]


@pytest.mark.parametrize("text, expected", [
    ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
    ("SPDX-License-Identifier: GPL-3.0-or-later", ["gpl-3.0-or-later"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3.0"]),
    ("licensed under CC BY-NC 4.0. Also CC-BY 4.0", ["cc-by-nc", "cc-by-4.0"]),
    ("Released under the MIT License; see https://creativecommons.org/licenses/by-sa/4.0/", ["mit", "cc-by-sa"]),
    ("FreeBSD license, or the GPL", ["bsd-2-clause", "gpl"]),
    ("the apache helicopter has a driving licence", []),
])
def test_notices_get_their_most_telling_label(text, expected):
    assert labels(text) == expected


def test_covered_finds_go_unless_they_are_stronger():
    found = [(0, 9, 1, 5), (0, 9, 1, 3), (2, 8, 2, 0), (3, 7, 1, 1), (5, 12, 0, 2), (6, 11, 0, 4)]
    rest = [a for a in found if not any(
        b != a and b[0] <= a[0] and b[1] >= a[1] and (b[2], b[1] - b[0], -b[3]) > (a[2], a[1] - a[0], -a[3]) for b in found)]
    assert sorted(without_contained(found)) == sorted(rest) == [(0, 9, 1, 3), (2, 8, 2, 0), (5, 12, 0, 2)]


def test_every_rule_is_tried_where_it_matches():
    # A rule without a keyword in a text that it describes could never find it.
    def described(rule):
        body = rule.pattern.pattern.decode().removeprefix("(?<= )").removesuffix("(?= )")
        return st.tuples(st.just(rule), st.from_regex(body, fullmatch=True))

    @settings(max_examples=1500, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.sampled_from(license_rules()).flatmap(described))
    def check(case):
        rule, text = case
        assert set(rule.keywords) & set(text.encode("utf-8", "replace").split(b" ")), (rule.label, text)

    check()


def test_phrases_equal_a_plain_search(spark, tmp_path):
    chance = random.Random(5)
    parts = ["CC", "by", "cc-BY", "General", "public", "LICENSE", "all", "rights", "reserved", "é", "ccé", ".", "\n", "x1", "İ", "GNU", "version 3"]
    texts = [None, "", "...", "cc by " * 5000] + [chance.choice(" -").join(chance.choices(parts, k=chance.randint(1, 40))) for _ in range(400)]
    rows = [*enumerate(texts), (1, ""), (None, "cc by")]
    spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, matches int").write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for i, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        expected.append((i, len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None, ",".join(sorted({p[1] for p in places}))))
    got = queries.document_licenses(spark, str(tmp_path)).collect()
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:6]) for r in got)
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in got)


def test_empty_table_has_no_licenses(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
