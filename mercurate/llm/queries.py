"""The text operators applied to whole tables with production settings.

Each function takes ``(spark, folder_of_tables)`` and returns one row per
document or page, with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurate.llm.byte_bpe import decoded, encode, read_ranks
from mercurate.llm.common import table
from mercurate.llm.decontaminate import with_passages
from mercurate.llm.language import address_parts, fit_text_model, identify_languages
from mercurate.llm.licenses import find_licenses
from mercurate.llm.lm_score import cross_entropy_difference
from mercurate.llm.page_text import extract_main_text
from mercurate.llm.personal_data import KINDS, find_personal_data
from mercurate.llm.quality import quality_verdicts
from mercurate.llm.search import search
from mercurate.llm.simhash import near_duplicate_groups
from mercurate.llm.token_counts import read_vocabulary, token_count
from mercurate.llm.warc import read_archives, write_archives


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, sf_dir, "documents"), shingle_words=4, max_distance=4)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    found = with_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), window=10)
    hit = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    found = found.select("doc_id", F.col("passages.n_words").alias("n_words"), hit.alias("n_hit"), F.col("passages.items").alias("items"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document, and the bytes they decode to, as digests."""
    ranks = read_ranks(spark, f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    encoded = encode(table(spark, sf_dir, "documents"), ranks)
    return encoded.select(
        F.col("id").alias("doc_id"), F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded("tokens", ranks, spark), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizers: str | None = None, limit: int = 2048) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    vocabulary = read_vocabulary(spark, f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    counted = table(spark, sf_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary, spark).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    verdicts = quality_verdicts(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select(F.col("id").alias("doc_id"), *(F.col(f"measures.{c}").alias(c) for c in counts), "base_failed", "kept")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document from its text, its declared language and its source's usual one."""
    documents = table(spark, sf_dir, "documents")
    found = identify_languages(documents, fit_text_model(documents), declared=F.col("lang"), host=F.col("source"))
    return found.select(F.col("id").alias("doc_id"), "language", "confidence", "kept")


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every web page from its text, markup, address suffix and host, with a text model fitted on documents."""
    pages = table(spark, sf_dir, "pages")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([A-Za-z-]+)", 1)
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    pages = pages.select("page_id", "url", declared.alias("declared"), text.alias("text"))
    found = identify_languages(pages, fit_text_model(table(spark, sf_dir, "documents")), "page_id",
                               declared=F.col("declared"), **address_parts(F.col("url")))
    return found.select(F.col("id").alias("page_id"), "language", "confidence", "kept")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of personal data in every document, and of terms that disclose it."""
    found = find_personal_data(table(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "term")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *map(number, KINDS[:4]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as it is read back from the archives it was written to."""
    records = read_archives(write_archives(table(spark, sf_dir, "pages")), keep_payload=False)

    def page(name: str) -> Column:
        return F.regexp_extract(name, "^urn:page:(.*)$", 1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "verified")


def document_lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much more every document resembles those of good quality than the whole collection."""
    labels = table(spark, sf_dir, "labels")
    scores = cross_entropy_difference(table(spark, sf_dir, "documents"), labels.where("quality = 1"))
    return scores.withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = extract_main_text(table(spark, sf_dir, "pages"))
    return texts.select(F.col("id").alias("page_id"), F.col("address").alias("url"), "text", F.length("text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices and copyright statements of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    phrases that are always reported; ``labels`` has what the other rules found too.
    """
    found = find_licenses(table(spark, sf_dir, "documents")).withColumn("base", F.filter("matches", lambda m: m["always"]))

    def labels(matches: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"), labels("base").alias("base_labels"), labels("matches").alias("labels"), F.col("confidence").alias("score"))


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    found = search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), top=10)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
