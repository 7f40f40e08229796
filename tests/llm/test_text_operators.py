"""The text operators against plain, slow versions of what they compute. All texts and data here are made up."""

import io
import itertools
import os

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercurate.llm import byte_bpe, decontaminate, language, lm_score, page_text, personal_data, quality, simhash, token_counts, warc

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = "the quick brown fox jumps over a lazy dog while seven wizards brew strong potions near quiet rivers".split()
LONG = " ".join(WORDS[i * i % len(WORDS)] + str(i % 7) for i in range(3000))
ODD = [None, "", " \n ", "one", "Σ ΑΣ İé\x1c\x85 x", "<|endoftext|> it's 12²  \n\n y", "a" * 3000, "😀 中文", LONG, LONG]


@pytest.fixture(scope="module")
def odd_texts(spark):
    """Odd texts, a repeated row, a missing id, and an extra column with an operator's own name."""
    rows = [*enumerate(ODD), (3, "one"), (None, "no id")]
    return spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, passages int").repartition(3)


def test_fingerprints_link_within_the_distance(spark):
    rows = [(i, " ".join(WORDS[: 4 + i % 9] + [WORDS[i % 5]])) for i in range(60)] + [(60, None), (61, "")]
    got = {r["id"]: r for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 2, 6).collect()}
    bits = {}
    for i, text in rows:
        words = (text or "").split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 2]), 42) for k in range(len(words) - 1)]
        bits[i] = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    group = {i: i for i in bits}
    for _ in bits:
        for a, b in itertools.combinations(bits, 2):
            if (bits[a] ^ bits[b]).bit_count() <= 6:
                group[a] = group[b] = min(group[a], group[b])
    assert {i: (r["fingerprint"] % (1 << 64), r["component"]) for i, r in got.items()} == {i: (bits[i], group[i]) for i in bits}


def test_every_pair_within_the_distance_shares_a_key():
    keys = simhash.chain_keys(4)
    for flipped in itertools.combinations(range(0, 64, 3), 4):
        x = sum(1 << b for b in flipped)
        assert any(all(x >> low & ((1 << width) - 1) == 0 for low, width in parts) for _, parts in keys)


def test_one_document_of_a_group_stays(odd_texts):
    kept = simhash.one_per_group(odd_texts)
    assert kept.columns == odd_texts.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == [0, 3, 4, 5, 6, 7, 8]


def test_passages_are_found_and_cut(spark, odd_texts):
    items = spark.createDataFrame([("i1", " ".join(WORDS)), ("i2", "Seven, wizards!"), ("i3", None), (None, "")], "item_id string, text string")
    rows = [(1, "x " + " ".join(WORDS[2:14]).upper() + " y"), (2, "the seven wizards met"), (3, "quick brown fox"), (4, None), (5, "seven wizards")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r["doc_id"]: r["passages"] for r in decontaminate.with_passages(docs, items).collect()}
    assert {i: ([tuple(s) for s in p["spans"]], p["items"]) for i, p in found.items()} == {
        1: ([(1, 13)], ["i1", "i2"]), 2: ([(1, 3)], ["i2"]), 3: ([], []), 4: ([], []), 5: ([(0, 2)], ["i2"])}
    cut = {r["doc_id"]: r["text"] for r in decontaminate.remove_contamination(docs, items, max_coverage=0.9).collect()}
    assert cut == {1: "x  y", 2: "the  met", 3: "quick brown fox", 4: None}
    assert decontaminate.remove_contamination(odd_texts, items.limit(0)).count() == odd_texts.count()


def test_large_benchmarks_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "AUTOMATON_CHARS", 20)
    items = spark.createDataFrame([(i, f"{a} {b}") for i, (a, b) in enumerate(zip(WORDS, WORDS[1:]))], "item_id int, text string")
    found = decontaminate.with_passages(spark.createDataFrame([(" ".join(WORDS),)], "text string"), items).first()["passages"]
    assert [tuple(s) for s in found["spans"]] == [(0, len(WORDS))] and len(found["items"]) == len(WORDS) - 1


def test_encoding_equals_the_library_and_round_trips(spark, odd_texts):
    ranks = byte_bpe.read_ranks(spark, f"{TOKENIZERS}/byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.encode(odd_texts, ranks).withColumn("bytes", byte_bpe.decoded("tokens", ranks, spark)).collect()
    want = [*enumerate(ODD), (3, "one"), (None, "no id")]
    assert sorted((str(r["id"]), r["tokens"], bytes(r["bytes"]).decode()) for r in rows) == sorted(
        (str(i), plain.encode_ordinary(t or ""), t or "") for i, t in want)


def test_token_counts_equal_the_library(spark, odd_texts):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    counted = odd_texts.select("text", token_counts.token_count(F.col("text"), token_counts.read_vocabulary(spark, path), spark).alias("n"))
    for row in counted.collect():
        assert row["n"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids)


def test_cutoffs_hold_their_bound_and_spare_good_documents(spark):
    assert quality.chance_of_so_few(0, 100, 0.02) == pytest.approx(0.98 ** 100)
    steps, none = np.array([[0, 0], [3, 0]]), np.array([0, 0])
    assert quality.choose_cutoffs(steps, np.array([2000, 0]), np.array([0, 50]), none, 0.01, 0.01) == [2, quality.STEPS]
    assert quality.choose_cutoffs(steps, np.array([20, 0]), np.array([0, 50]), none, 0.01, 0.01) is None
    good, bad = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}%" for i in range(60))
    docs = spark.createDataFrame([(i, bad if i % 10 == 0 else good, "en") for i in range(4000)] + [(None, None, None)], "doc_id int, text string, lang string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).otherwise(1).alias("quality"))
    verdicts = quality.quality_verdicts(docs, labels).collect()
    assert len(verdicts) == 4001 and all(r["kept"] == (r["id"] is not None and r["id"] % 10 != 0) for r in verdicts)


def test_few_hundred_labels_of_a_language_prove_cutoffs(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}%" for i in range(60))
    docs = spark.createDataFrame([(i, bad if i % 10 == 0 else good, f"l{i % 4}") for i in range(1200)], "doc_id int, text string, lang string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).otherwise(1).alias("quality"))
    assert all(r["kept"] == (r["id"] % 10 != 0) for r in quality.quality_verdicts(docs, labels).collect())


def test_measures_of_a_text():
    assert quality.measure("a b c d\na b c\n\na b c\n$|") == {
        "n_words": 11, "word_chars": 12, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 9, "n_lines": 4, "n_capital_words": 0}


def test_terms_that_disclose_an_entity_are_found(spark):
    places = ["ask", "tell", "call", "meet", "see"]
    rows = [(i, f"please {p} Zebulon {p}ing at z@example.org soon") for i, p in enumerate(places)]
    rows += [(i, f"please note card 4111 1111 1111 1111 or +44 20 7946 0958, 10.0.0.1 and 300.1.1.1 soon {i}") for i in range(5, 60)] + [(60, None)]
    found = {r["id"]: r["spans"] for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert len(found) == 61 and found[60] == []
    assert "Zebulon" in [rows[0][1][s["start"]:s["end"]] for s in found[0] if s["kind"] == "term"]
    assert [s["kind"] for s in found[7] if s["kind"] != "term"] == ["card", "phone", "ip"]
    clean = personal_data.remove_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).where("doc_id = 0").first()["text"]
    assert "[EMAIL]" in clean and "Zebulon" not in clean


def test_disclosing_terms_go_from_the_whole_text(spark):
    # People and addresses are made up for the test.
    far = " ".join(WORDS)
    rows = [(0, f"Zebulon came. {far} a1 b1 c1 write to box7@example.org today"), (1, f"we saw {far[::-1]} x9 box7@example.org and then Zebulon left"),
            (2, f"Quillon wrote {far} once, ask quillon.info@example.org"), (3, f"Unique words {far} and nobody7@example.org")]
    rows += [(i, f"{far} {far[::-1]} info we saw came left write today and then once ask wrote {i}") for i in range(4, 80)]
    clean = {r["doc_id"]: r["text"] for r in personal_data.remove_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert clean[0] == rows[0][1].replace("Zebulon", "[TERM]").replace("box7@example.org", "[EMAIL]")
    assert clean[1] == rows[1][1].replace("Zebulon", "[TERM]").replace("box7@example.org", "[EMAIL]")
    assert clean[2] == rows[2][1].replace("Quillon", "[TERM]").replace("quillon.info@example.org", "[EMAIL]")
    assert clean[3] == rows[3][1].replace("nobody7@example.org", "[EMAIL]")


def test_archives_round_trip_and_damage_shows(spark, tmp_path):
    rows = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://b/", None), (None, "http://c/", "é" * 300_000)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id int, url string, html string").coalesce(1), str(tmp_path))
    got = {r["record_id"]: r for r in warc.read_archives(archives).collect()}
    assert (got["urn:page:1"]["record_type"], got["urn:page:1"]["refers_to"], got["urn:page:1"]["payload_bytes"]) == ("revisit", "urn:page:2", 4)
    assert bytes(got["urn:page:2"]["payload"]) == b"same" and got["urn:page:3"]["payload_bytes"] == 0 and len(got) == 4
    record = warc.record("urn:x", "http://a/", b"text", None, "2024-01-01T00:00:00Z")
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(record[:-30])))


def test_shared_runs_go_and_articles_stay(spark):
    menu = "<div>start news sport weather travel money culture opinion video contact</div>"
    rows = [(i, "http://h/x", f"{menu}<p>{' '.join(f'u{i}w{k}' for k in range(9))} &amp; é<br>z") for i in range(3)]
    rows += [(i, "http://h/y", f"{menu}<nav>n</nav><article><h1>T</h1><p class='ad'>buy</p><p>same  words</article><footer>f{i}</footer>") for i in (3, 4)]
    rows += [(5, None, None)]
    got = {r["id"]: r["text"] for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {**{i: f"{' '.join(f'u{i}w{k}' for k in range(9))} & é z" for i in range(3)}, 3: "T\nsame words", 4: "T\nsame words", 5: ""}


def test_near_copies_and_chance_repeats_keep_their_text(spark):
    def story(name: str) -> str:
        return " ".join(f"{name}{k}" for k in range(60))

    menu, phrase = "start news sport weather travel money culture opinion video contact", "on the other hand it may well be that"
    texts = {i: ("http://copies/", f"{story('a')} printed on day {i} {story('b')}") for i in range(3)}
    texts |= {i: ("http://many/", f"{story(f'p{i}x')} {phrase if i < 12 else 'so'} {story(f'q{i}x')}") for i in range(10, 40)}
    rows = [(i, url, f"<div>{menu if url == 'http://many/' else ''}</div><p>{text}</p>") for i, (url, text) in texts.items()]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string").repartition(3)).collect()
    assert {r["id"]: r["text"] for r in got} == {i: text for i, (_, text) in texts.items()}


def test_containers_around_the_page_article_are_not_marks():
    article = "<article><header>Title</header><p>the story</p><div class='share'>post it</div></article>"

    def kept(html: str) -> list[str]:
        return [text for text, place in page_text.page_blocks(html) if place != page_text.MARKED]

    assert kept(f"<body><form id='f'><nav>menu</nav>{article}</form><div>rest of the page</div>") == ["Title", "the story", "rest of the page"]
    for name in ("has-sidebar", "page no-sidebar", "content-sidebar-wrap"):
        assert kept(f"<div class='{name}'>{article}<div class='sidebar'>aside</div></div>") == ["Title", "the story"]
    assert kept("<div class='content-sidebar-wrap'><main>short</main></div><p>longer than the main text") == ["short", "longer than the main text"]
    assert kept("<form><div>a page without an article</div><div class='menu'>menu</div></form>") == ["a page without an article"]
    assert kept("<p>a story without markup</p><div class='comments'><article>nice</article></div><form>your name</form>") == ["a story without markup"]
    assert kept(f"{article}<aside><article>a teaser that is longer than the story</article></aside>") == ["Title", "the story"]


def test_languages_use_all_evidence(spark):
    text = {"en": "the weather with those other things that they thought", "de": "ich glaube nicht dass wir schon fertig werden können"}
    rows = [(i, text[lang], lang) for i, lang in enumerate(["en", "de"] * 40)]
    model = language.fit_text_model(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    counts = np.full(language.PLACES, 0.5)
    np.add.at(counts, np.concatenate([language.sequence_places(text["de"])] * 40), 1)
    assert sorted(model) == ["de", "en"] and np.allclose(model["de"], np.log(counts / counts.sum()))
    asked = spark.createDataFrame([(1, text["de"], None, None), (2, None, "de-AT", None), (3, "", None, "http://x.example.de/a"), (4, None, None, None)],
                                  "doc_id int, text string, declared string, url string")
    got = language.identify_languages(asked, model, declared=F.col("declared"), **language.address_parts(F.col("url"))).collect()
    assert {r["id"]: r["language"] for r in got} == {1: "de", 2: "de", 3: "de", 4: "und"}


def test_rare_languages_keep_their_model(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCUMENTS", 50)
    rows = [(i, "ich glaube nicht" if i % 1000 == 0 else "the weather", "de" if i % 1000 == 0 else "en") for i in range(6000)]
    assert sorted(language.fit_text_model(spark.createDataFrame(rows, "doc_id int, text string, lang string"))) == ["de", "en"]


def test_documents_in_languages_without_a_model_stay(spark):
    rows = [(i, "the weather with those other things", "en") for i in range(40)] + [(40, "dydh da ha fatla genes", "kw"), (41, "???", None), (42, "", "en-GB"), (43, None, "")]
    kept = language.in_known_languages(spark.createDataFrame([(*r, "s") for r in rows], "doc_id int, text string, lang string, source string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(41), 42]


def test_scores_prefer_texts_like_the_target(spark, odd_texts):
    scores = lm_score.cross_entropy_difference(odd_texts, odd_texts.where("doc_id = 8")).collect()
    assert len(scores) == odd_texts.count()
    by_id = {r["id"]: r for r in scores}
    assert by_id[0]["difference"] is None and by_id[9]["difference"] < by_id[6]["difference"]


def test_empty_tables_give_empty_results(spark, odd_texts):
    none = odd_texts.limit(0)
    ranks = {bytes([b]): b for b in range(256)}
    for result in (simhash.one_per_group(none), byte_bpe.encode(none, ranks), personal_data.remove_personal_data(none), language.in_known_languages(none),
                   lm_score.cross_entropy_difference(none, none), quality.quality_verdicts(none, none.withColumn("quality", F.lit(1))),
                   page_text.extract_main_text(none, "doc_id", "source", "text"), warc.read_archives(warc.write_archives(none, None, "doc_id", "source", "text"))):
        assert result.count() == 0
