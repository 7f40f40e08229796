"""Document queries: exact round trips over files the test writes itself."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from mercurate.plans import documents
from mercurate.sources.files import scan_files, scan_files_with_spark


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_scan_files_keeps_hidden_and_empty_files(spark, tmp_path):
    _write(tmp_path, "a/1.txt", b"one\x0ctwo")
    _write(tmp_path, "a/2.txt", b"")
    _write(tmp_path, "b/_3.txt", b"x")
    _write(tmp_path, "b/.4.txt", b"yz")
    rows = {r["relative_path"]: (r["length"], bytes(r["content"])) for r in scan_files(spark, str(tmp_path)).collect()}
    assert rows == {"a/1.txt": (7, b"one\x0ctwo"), "a/2.txt": (0, b""), "b/_3.txt": (1, b"x"), "b/.4.txt": (2, b"yz")}


def test_both_scans_find_the_same_files(spark, tmp_path):
    packed = gzip.compress(b"stays packed")
    for name in ("top.txt", "a/b/c/deep 100%.txt", "a/_x.gz", "a/b/.y.gz", "a/empty", "_h/é.txt"):
        _write(tmp_path, name, b"" if name == "a/empty" else packed if name.endswith("gz") else name.encode())
    (tmp_path / "no files").mkdir()
    found, other = (sorted((r["path"], r["relative_path"], r["length"], bytes(r["content"])) for r in scan(spark, str(tmp_path)).collect())
                    for scan in (scan_files, scan_files_with_spark))
    assert found == other and len(found) == 6
    assert {row[1]: row[3] for row in found}["a/b/.y.gz"] == packed


def test_many_small_files_take_few_tasks(spark, tmp_path):
    for i in range(400):
        _write(tmp_path, f"s{i % 3}/{i}.txt", b"%d" % i)
    files = scan_files(spark, str(tmp_path))
    assert files.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert sorted(int(bytes(r["content"])) for r in files.collect()) == list(range(400))


def test_pages_and_texts_round_trip(spark, tmp_path):
    _write(tmp_path, "s1/10.txt", "première\x0cpage deux\x0c".encode())
    _write(tmp_path, "s1/11.txt", b"")
    # Made-up corrupted bytes for the test: not valid UTF-8.
    _write(tmp_path, "s2/12.txt", b"\xff\xfe\x00bad")
    pages = documents.extract_statement_pages(spark, str(tmp_path))
    got = sorted((r["doc_id"], r["page_no"], r["text"], r["error"]) for r in pages.collect())
    assert got == [
        (10, 1, "première", None), (10, 2, "page deux", None), (10, 3, "", None),
        (11, 1, "", None), (12, None, None, "undecodable"),
    ]
    texts = {r["doc_id"]: r for r in documents.statements_to_text(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert texts[10]["text"] == "premièrepage deux" and texts[10]["n_pages"] == 3
    assert texts[11]["text"] == "" and texts[11]["n_pages"] == 1
    assert texts[12]["text"] is None and texts[12]["error"] == "undecodable"


def test_assemble_restores_page_order(spark):
    pages = spark.createDataFrame(
        [("d", 3, "c", None), ("d", 1, "a", None), ("d", 2, "b", None)], documents.PAGE_SCHEMA
    ).repartition(3)
    row = documents.assemble_pages(pages).first()
    assert (row["text"], row["n_pages"]) == ("abc", 3)


def test_written_texts_read_back_whole(spark, tmp_path):
    texts = [("s1", "line one\nline two\n"), ("s1", ""), ("s1", ""), ("s2", "tail\r\n\n"), ("s2", "\x1e"), ("", "no name"), ("~", "tilde"), ("a=b/c%", "x")]
    df = spark.createDataFrame(texts, "source string, text string").coalesce(1)
    documents.write_texts(df, str(tmp_path / "t"))
    back = documents.read_texts(spark, str(tmp_path / "t"))
    assert sorted((r["source"], r["text"]) for r in back.collect()) == sorted(texts)


def test_texts_survive_cuts_between_tasks(spark, tmp_path):
    texts = [("s", f"{i}\n\x1e-- end" * (i % 5)) for i in range(200)]
    documents.write_texts(spark.createDataFrame(texts, "source string, text string").coalesce(1), str(tmp_path / "t"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in (37, 64, 501):
            for key in before:
                spark.conf.set(key, str(size))
            back = documents.read_texts(spark, str(tmp_path / "t"))
            assert back.rdd.getNumPartitions() > 8
            assert sorted(map(tuple, back.collect())) == sorted(texts)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_texts_with_the_end_mark_read_back_whole(spark, tmp_path):
    mark, looks_alike = documents.TEXT_END, documents.TEXT_END.replace("-- end", "+-- end")
    texts = [("s", f"a{mark}b"), ("s", mark), ("s", mark * 3 + "\x1e"), ("s", looks_alike), ("s", looks_alike.replace("+", "++") + mark), ("s", mark[:-1])]
    documents.write_texts(spark.createDataFrame(texts, "source string, text string").coalesce(1), str(tmp_path / "t"))
    assert sorted(map(tuple, documents.read_texts(spark, str(tmp_path / "t")).collect())) == sorted(texts)


def test_one_file_each(spark, tmp_path):
    df = spark.createDataFrame([("s", "a\nb"), ("s", ""), ("r", "c")], "source string, text string").coalesce(1)
    documents.write_texts(df, str(tmp_path / "t"), one_file_each=True)
    assert sorted((p.parent.parent.name, p.read_bytes()) for p in (tmp_path / "t").rglob("*.txt")) == [
        ("source=r", b"c\n"), ("source=s", b"\n"), ("source=s", b"a\nb\n")]


def test_one_file_each_takes_one_file_and_named_folders(spark, tmp_path):
    names = ["s", "", "~", None, "a=b/c%", "x y:\"z\"", "\x01{é}[]^?*'#\\\x7f"]
    df = spark.createDataFrame([(name, f"text {i}") for i, name in enumerate(names)], "source string, text string")
    documents.write_texts(df, str(tmp_path / "each"), one_file_each=True)
    documents.write_texts(df, str(tmp_path / "packed"))
    files = [p for p in (tmp_path / "each").rglob("*") if p.is_file() and "_SUCCESS" not in p.name]
    assert len(files) == len(names)
    each, packed = ({str(p.parent.relative_to(tmp_path / kind)) for p in (tmp_path / kind).rglob("part*.txt")} for kind in ("each", "packed"))
    assert each == packed
    with pytest.raises(FileExistsError):
        documents.write_texts(df, str(tmp_path / "each"), one_file_each=True)
    assert sorted(p.name for p in tmp_path.iterdir()) == ["each", "packed"]


def test_decoder_errors_other_than_bad_bytes_fail_the_job(spark):
    files = spark.createDataFrame([("a", b"1,2"), ("b", b"\xff")], "path string, content binary")
    pages = documents.extract_pages(files, lambda content: content.decode().split(",")).collect()
    assert sorted(map(tuple, pages), key=str) == [("a", 1, "1", None), ("a", 2, "2", None), ("b", None, None, "undecodable")]
    with pytest.raises(Exception, match="ZeroDivisionError"):
        documents.extract_pages(files, lambda content: [str(1 // 0)]).collect()


def test_write_statement_texts_matches_documents(spark, small):
    back = documents.write_statement_texts(spark, small)
    docs = documents.load(spark, small, "documents").select("source", "text")
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0
    assert back.where(F.col("text").isNull()).count() == 0
