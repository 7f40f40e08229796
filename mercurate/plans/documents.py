"""Paged statement documents to text.

A document file holds its pages in order, separated by form feeds
(U+000C), encoded as UTF-8. Files are scanned with their bytes
(:func:`mercurate.sources.files.scan_files`), split into page rows, and
reassembled into one text per document. Decoding stays in the JVM
(``is_valid_utf8``, ``split``); a caller with another file format passes a
``decoder`` (bytes to a list of page texts) that runs on the executors
through ``mapInPandas``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurate.session import scratch_path
from mercurate.sources.files import arrow_uri, scan_files, write_files
from mercurate.sources.tables import load, open_partitions

# Functions of this module run inside Python tasks; shipping them by value
# means executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_BREAK = "\x0c"
#: Ends a text in a file of several. Its first character occurs in it only once, so no text can run into it.
TEXT_END = "\x1e-- end of text --\n"
#: A text's own mark gets a plus sign after its first character, and so does one that looks like that.
_OWN_MARK, _MARKED_MARK = r"\x1e(\+*-- end of text --\n)", r"\x1e\+(\+*-- end of text --\n)"
UNDECODABLE = "undecodable"
PAGE_SCHEMA = "path string, page_no int, text string, error string"


def _doc_id(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"([^/]+)\.txt$", 1).cast("bigint")


def _source(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"([^/]+)/[^/]+$", 1)


def _page_arrays(files: DataFrame) -> DataFrame:
    """Per file: ``pages`` (array of page texts) or NULL with ``error`` set."""
    text = F.col("content").cast("string")
    valid = F.is_valid_utf8(text)
    return files.select(
        "path",
        F.when(valid, F.split(text, PAGE_BREAK, -1)).alias("pages"),
        F.when(~valid, F.lit(UNDECODABLE)).alias("error"),
    )


def _decode_with(decoder: Callable[[bytes], list[str]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    pages = decoder(bytes(content))
                except ValueError:
                    rows.append((path, None, None, UNDECODABLE))
                    continue
                rows.extend((path, i + 1, page, None) for i, page in enumerate(pages))
            yield pd.DataFrame(rows, columns=["path", "page_no", "text", "error"])

    return run


def extract_pages(files: DataFrame, decoder: Callable[[bytes], list[str]] | None = None) -> DataFrame:
    """One row per page: ``path, page_no`` (1-based), ``text, error``.

    A file that cannot be decoded gives one row with ``page_no`` and ``text``
    NULL and ``error = 'undecodable'``; the job goes on. A ``decoder`` says so
    by a ``ValueError`` (as ``bytes.decode`` does); its other errors fail the job.
    """
    if decoder is not None:
        return files.select("path", "content").mapInPandas(_decode_with(decoder), PAGE_SCHEMA)
    arrays = _page_arrays(files)
    return arrays.select("path", F.posexplode_outer("pages").alias("pos", "text"), "error").select(
        "path",
        F.when(F.col("error").isNull(), F.col("pos") + 1).cast("int").alias("page_no"),
        "text",
        "error",
    )


def assemble_pages(pages: DataFrame, key: str = "path") -> DataFrame:
    """One text per document: its pages concatenated in ``page_no`` order, no separator.

    Pages may arrive in any order and from any partition; each group is one
    document, whose size is bounded by that document.
    """
    return pages.groupBy(key).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("page_no", "text"))), lambda p: p["text"]), ""
        ).alias("text"),
        F.count("page_no").cast("int").alias("n_pages"),
        F.max("error").alias("error"),
    ).select(
        key,
        F.when(F.col("error").isNull(), F.col("n_pages")).alias("n_pages"),
        F.when(F.col("error").isNull(), F.col("text")).alias("text"),
        "error",
    )


def document_texts(files: DataFrame) -> DataFrame:
    """One row per file: ``doc_id, source, n_pages, text, error``.

    With the built-in decoder every file is one document, so pages are
    joined in place without a shuffle.
    """
    arrays = _page_arrays(files)
    return arrays.select(
        _doc_id(F.col("path")).alias("doc_id"),
        _source(F.col("path")).alias("source"),
        F.size("pages").cast("int").alias("n_pages"),
        F.array_join("pages", "").alias("text"),
        "error",
    ).select(
        "doc_id", "source",
        F.when(F.col("error").isNull(), F.col("n_pages")).alias("n_pages"),
        "text", "error",
    )


def list_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` with its relative path, size and bytes."""
    return scan_files(spark, folder).select("relative_path", "length", "content")


def extract_statement_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of every document file under ``folder``."""
    pages = extract_pages(scan_files(spark, folder))
    return pages.select(_doc_id(F.col("path")).alias("doc_id"), "page_no", "text", "error")


def _folder_name(value: Column) -> Column:
    """``value`` as Spark names the folder of a partition."""
    for sign in "%\"#'*/:=?\\{[]^\x7f" + "".join(map(chr, range(1, 32))):
        value = F.replace(value, F.lit(sign), F.lit(f"%{ord(sign):02X}"))
    return F.coalesce(value, F.lit("__HIVE_DEFAULT_PARTITION__"))


def write_texts(df: DataFrame, path: str, text_col: str = "text", by: str = "source", one_file_each: bool = False) -> None:
    """Write texts as UTF-8 text files, in one folder per ``by`` value.

    Each task writes the texts it has, so nothing is shuffled and a large
    source is written by many tasks. Texts follow each other in a file, each
    ended by ``TEXT_END``, and :func:`read_texts` reads them back whole. All are
    written byte for byte, but for a plus sign in a text's own ``TEXT_END``. With ``one_file_each`` every text
    has a file of its own, ended by a newline.
    """
    text, end = F.col(text_col), "\n" if one_file_each else TEXT_END
    if not one_file_each:
        text = F.regexp_replace(text, _OWN_MARK, "\x1e+$1")
    # A folder name cannot be empty, so names made of tildes only, or of nothing, get one tilde more.
    named = F.regexp_replace(F.col(by).cast("string"), "^(~*)$", "$1~")
    if one_file_each and arrow_uri(df.sparkSession, path):
        folder = F.concat(F.lit(f"{by}="), _folder_name(named), F.lit("/has_text="), F.col(text_col).isNotNull().cast("string"))
        write_files(df.select(folder.alias("folder"), F.concat(F.coalesce(text, F.lit("")), F.lit(end)).alias("value")), path)
        return
    writer = df.select(F.coalesce(text, F.lit("")).alias("value"), named.alias(by), F.col(text_col).isNotNull().alias("has_text")).write
    writer = writer.option("lineSep", end).option("maxRecordsPerFile", "1" if one_file_each else "0")
    with open_partitions(df.sparkSession):
        writer.mode("errorifexists").partitionBy(by, "has_text").text(path)


def read_texts(spark: SparkSession, path: str, by: str = "source") -> DataFrame:
    """Read texts written by :func:`write_texts` (many to a file): ``by`` and ``text`` of each."""
    raw = spark.read.schema(f"value string, `{by}` string, has_text boolean").option("lineSep", TEXT_END).text(path)
    text = F.regexp_replace("value", _MARKED_MARK, "\x1e$1")
    return raw.select(F.regexp_replace(by, "^(~*)~$", "$1").alias(by), F.when(F.col("has_text"), text).alias("text"))


def statements_to_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Turn every document file under ``folder`` into one text and write the texts out."""
    texts = document_texts(scan_files(spark, folder))
    out = out or scratch_path(spark, "statement_texts")
    write_texts(texts.where(F.col("error").isNull()), out, one_file_each=True)
    return texts


def write_statement_texts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the ``documents`` table's texts as files grouped by source and read them back.

    Documents without text (NULL) are kept in a subfolder of their own, as a
    text file cannot tell NULL from empty text.
    """
    docs = load(spark, root, "documents").select("source", "text")
    out = out or scratch_path(spark, "document_texts")
    write_texts(docs, out)
    return read_texts(spark, out)
