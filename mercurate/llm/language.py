"""Language identification that fuses several kinds of evidence by Bayes' rule.

The evidence is the text itself (likelihoods of letter sequences), the language
its markup declares, the country or language suffix of its address, and what
language its host usually has. Host priors come from grouped counts and are
smoothed in levels: a host leans on its domain, and a domain on the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercurate.llm.common import fresh_name, text_function, text_key, written

#: Hash places for sequences of three bytes; the text model holds this many numbers per language.
PLACES = 1 << 15
#: Labelled documents of each language that the text model is fitted on, about.
TRAINING_DOCUMENTS = 1000
#: Sequences that count as independent evidence; those of longer texts are averaged down to it.
INDEPENDENT = 60
#: Documents that the prior of the level above is worth.
PRIOR_WEIGHT = 10.0
#: Chance that a declared language is right, and that an address suffix points to the language used.
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.7

#: Country suffixes of addresses whose main language has another code.
SUFFIX_LANGUAGES = {"uk": "en", "us": "en", "au": "en", "ie": "en", "at": "de", "mx": "es", "ar": "es", "cl": "es", "br": "pt", "jp": "ja", "cn": "zh", "kr": "ko"}


def sequence_places(text: str | None) -> np.ndarray:
    """Hash places of the three-byte sequences of a text's letters, with one space between words."""
    data = np.frombuffer((" ".join((text or "").lower().split()) + " ").encode(), np.uint8)
    letters = (data >= 128) | ((data >= 97) & (data <= 122)) | (data == 32)
    data = data[letters].astype(np.uint32)
    mixed = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(33 - PLACES.bit_length())


def fit_text_model(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Log-likelihoods of letter sequences by language, from about ``TRAINING_DOCUMENTS`` labelled documents of each.

    Languages with no more documents than that use all of them, so a rare one
    keeps its model in a table of any size. Of others a sample is drawn by a hash
    of the id, so it spreads over the whole table and is the same in every run.
    Tasks count their own documents, so a common language is not gathered in one
    of them. Languages with fewer than five labelled documents get no model.
    """
    labelled = documents.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    labelled = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("language"), F.col(text_col).alias("text"))
    sizes = written(labelled.groupBy("language").agg(F.count("*").alias("documents")).where("documents >= 5"), "language_sizes")
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = labelled.join(sizes, "language").where((F.col("documents") <= TRAINING_DOCUMENTS) | (place * F.col("documents") < TRAINING_DOCUMENTS))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each batch's documents (as place -1) and sequences by language and place."""
        for batch in batches:
            found: dict[str, np.ndarray] = {}
            for lang, text in zip(batch["language"].to_pylist(), batch["text"]):
                counts = found.setdefault(lang, np.zeros(PLACES + 1, np.int64))
                counts[1:] += np.bincount(sequence_places(text.as_py()), minlength=PLACES)
                counts[0] += 1
            for lang, counts in found.items():
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used - 1), pa.array(counts[used])], ["language", "place", "number"])

    sums = drawn.select("language", "text").mapInArrow(
        count, "language string, place long, number long").groupBy("language", "place").agg(F.sum("number").alias("number")).toArrow()
    languages, places, numbers = (sums[c].to_numpy() for c in ("language", "place", "number"))
    model = {}
    for lang in sorted(set(languages[(places < 0) & (numbers >= 5)])):
        mine = (languages == lang) & (places >= 0)
        counts = np.full(PLACES, 0.5)
        counts[places[mine]] += numbers[mine]
        model[lang] = np.log(counts / counts.sum()).astype(np.float32)
    return model


def _text_evidence(model: dict[str, np.ndarray], documents: DataFrame) -> Callable[[Column], Column]:
    """Column function: the text's log-likelihood for each language; null without letter sequences."""
    shared = documents.sparkSession.sparkContext.broadcast(np.stack(list(model.values()), axis=1))

    def start():
        def weigh(text: str | None) -> list | None:
            places = sequence_places(text)
            if not len(places):
                return None
            total = sum(shared.value[places[i:i + (1 << 18)]].sum(axis=0, dtype=np.float64) for i in range(0, len(places), 1 << 18))
            return (total * (min(len(places), INDEPENDENT) / len(places))).tolist()
        return lambda texts: [weigh(t) for t in texts]

    return text_function(start, "array<double>")


def _main_language(declared: Column) -> Column:
    """``de`` for ``de-AT`` or ``DE_at``."""
    return F.lower(F.substring_index(F.substring_index(F.trim(declared), "-", 1), "_", 1))


def identify_languages(
    documents: DataFrame, model: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text",
    declared: Column | None = None, suffix: Column | None = None, host: Column | None = None,
    domain: Column | None = None, min_confidence: float = 0.6,
) -> DataFrame:
    """One row per document: ``id``, ``text_hash``, ``language``, ``confidence`` and ``kept``.

    ``declared``, ``suffix``, ``host`` and ``domain`` are columns of
    ``documents``; evidence that is not given, null or about a language without
    a text model changes nothing. ``kept`` is false, and ``language`` is
    ``und``, if no language reaches ``min_confidence`` or a document has no
    evidence of its own (text, declaration or suffix). Repeated rows each get a
    row. Without a model every document is ``und``.
    """
    if not model:
        return documents.select(*text_key(id_col, text_col), F.lit("und").alias("language"),
                                F.lit(0.0).alias("confidence"), F.lit(False).alias("kept"))
    languages, nothing = list(model), F.lit(None).cast("string")
    short = _main_language(nothing if declared is None else declared)
    rows = documents.select(
        *text_key(id_col, text_col), short.alias("declared"), (nothing if suffix is None else suffix).alias("suffix"),
        F.coalesce(nothing if host is None else host, F.lit("")).alias("host"),
        F.coalesce(nothing if domain is None else domain, F.lit("")).alias("domain"),
        _text_evidence(model, documents)(F.col(text_col)).alias("evidence"))

    def points_to(column: str, right: float) -> list[Column]:
        wrong = (1 - right) / max(len(languages) - 1, 1)
        return [F.when(F.col(column).isin(languages), F.when(F.col(column) == lang, np.log(right)).otherwise(np.log(wrong))).otherwise(0.0)
                for lang in languages]

    own = [F.coalesce(F.col("evidence")[i], F.lit(0.0)) + d + s for i, (d, s) in enumerate(zip(
        points_to("declared", DECLARED_RIGHT), points_to("suffix", SUFFIX_RIGHT)))]
    seen = F.col("evidence").isNotNull() | F.col("declared").isin(languages) | F.col("suffix").isin(languages)
    rows = written(rows.select("id", "text_hash", "host", "domain", F.array(*own).alias("own"), F.coalesce(seen, F.lit(False)).alias("seen")), "evidence")
    priors = _host_priors(rows, len(languages))
    fused = rows.join(priors, ["host", "domain"]).withColumn("score", F.zip_with("own", "prior", lambda o, p: o + F.log(p)))
    best = F.array_max("score")
    sure = 1 / F.aggregate("score", F.lit(0.0), lambda total, s: total + F.exp(s - best))
    named = F.element_at(F.array(*map(F.lit, languages)), F.array_position("score", best).cast("int"))
    kept = F.col("seen") & (F.col("confidence") >= min_confidence)
    return fused.withColumn("confidence", sure).select(
        "id", "text_hash", F.when(kept, named).otherwise("und").alias("language"), "confidence", kept.alias("kept"))


def _host_priors(rows: DataFrame, n: int) -> DataFrame:
    """Share of each language by host, smoothed towards its domain's, and that towards the whole table's."""
    best = F.array_position("own", F.array_max("own"))
    counted = rows.groupBy("host", "domain").agg(*(F.count_if(F.col("seen") & (best == i + 1)).alias(f"n{i}") for i in range(n)))
    hosts = written(counted.select("host", "domain", F.array(*(F.col(f"n{i}").cast("double") for i in range(n))).alias("counts")), "hosts")
    sums = F.array(*(F.sum(F.col("counts")[i]) for i in range(n))).alias("counts")

    def smoothed(counts: str, above: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda s, c: s + c)
        return F.zip_with(counts, above, lambda c, a: (c + PRIOR_WEIGHT * a) / (total + PRIOR_WEIGHT))

    everywhere = [float(c or 0) for c in hosts.agg(sums).first()[0]]
    whole = F.array(*(F.lit((c + 1) / (sum(everywhere) + n)) for c in everywhere))
    domains = hosts.groupBy("domain").agg(sums).select("domain", smoothed("counts", whole).alias("above"))
    return hosts.join(domains, "domain").select("host", "domain", smoothed("counts", F.col("above")).alias("prior"))


def address_parts(url: Column) -> dict[str, Column]:
    """``host``, ``domain`` and ``suffix`` (as a language code) of an address, for :func:`identify_languages`."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    last = F.substring_index(host, ".", -1)
    country = F.create_map(*(F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair))
    return {"host": F.nullif(host, F.lit("")), "domain": F.substring_index(host, ".", -2), "suffix": F.coalesce(country[last], last)}


def in_known_languages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", host_col: str = "source") -> DataFrame:
    """Keep the documents whose language can be told, with all their columns.

    Those that are declared to be in a language without a text model stay as
    well: too few texts have it to judge them. Repeated rows are kept or
    dropped together; null and empty texts stay if their declaration tells.
    """
    model = fit_text_model(documents, id_col, text_col, lang_col)
    found = identify_languages(documents, model, id_col, text_col, declared=F.col(lang_col), host=F.col(host_col))
    key = fresh_name(documents, "document_key")
    rejected = written(found.where(~F.col("kept")).select(F.struct("id", "text_hash").alias(key)).distinct(), "rejected")
    judged = F.col(lang_col).isNull() | _main_language(F.col(lang_col)).isin(["", *model])
    keyed = documents.withColumn(key, F.when(judged, F.struct(*text_key(id_col, text_col))))
    return keyed.join(rejected, key, "left_anti").drop(key)
