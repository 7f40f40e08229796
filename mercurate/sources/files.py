"""Whole files as rows: ``(path, relative_path, length, content)``, and rows as files.

A folder of delivered documents may hold very many small files, some of them
empty or with names starting with ``_`` or ``.``. Tasks list its folders, level by
level, and then read the files that were found, dealt out evenly, with Arrow's
file systems. Only the number of files passes through the Spark driver.

Where Arrow has no access, Spark's ``binaryFile`` source reads the files. It skips
empty and hidden ones, so these are found by the Hadoop FileSystem and filled in.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Callable, Iterator
from functools import reduce
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurate.operators.sizing import materialize
from mercurate.sources.tables import hadoop_fs, path_exists

# Functions of this module run inside Python tasks; shipping them by value
# means executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: File systems that tasks reach through Arrow as Spark does, without settings of their own.
ARROW_SCHEMES = ("file", "hdfs")
#: Files and bytes that a task reads, about, and bytes that it hands on at once.
TASK_FILES, TASK_BYTES, BATCH_BYTES = 5_000, 64 << 20, 4 << 20


def arrow_uri(spark: SparkSession, folder: str) -> str | None:
    """The address of ``folder`` for Arrow, or None if Arrow has no access to its file system."""
    fs, jpath = hadoop_fs(spark, folder)
    uri = re.sub("^file:/+", "file:///", fs.makeQualified(jpath).toUri().toString())
    if uri.partition(":")[0] not in ARROW_SCHEMES:
        return None
    try:
        pafs.FileSystem.from_uri(uri)
    except (OSError, pa.ArrowException):
        return None
    return uri


def _list_folders(uri: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = pafs.FileSystem.from_uri(uri)
        for batch in batches:
            for folder in batch["relative_path"].to_pylist():
                found = filesystem.get_file_info(pafs.FileSelector(f"{base.rstrip('/')}/{folder}"))
                # Hadoop keeps checksums of local files in hidden files beside them.
                found = [f for f in found if not (uri.startswith("file:") and re.fullmatch(r"\..*\.crc", f.base_name, re.DOTALL))]
                yield pa.RecordBatch.from_arrays([
                    pa.array([f"{folder}{info.base_name}" for info in found], pa.string()),
                    pa.array([info.type == pafs.FileType.Directory for info in found], pa.bool_()),
                    pa.array([info.size or 0 for info in found], pa.int64()),
                ], ["relative_path", "is_folder", "length"])

    return run


def _find_files(spark: SparkSession, uri: str) -> DataFrame:
    """Path and length of every file under ``uri``; each folder is listed by one task."""
    folders, levels = spark.createDataFrame([("",)], "relative_path string"), []
    while True:
        found = materialize(folders.mapInArrow(_list_folders(uri), "relative_path string, is_folder boolean, length bigint"))
        levels.append(found.where("NOT is_folder").select("relative_path", "length"))
        folders = found.where("is_folder").select(F.concat("relative_path", F.lit("/")).alias("relative_path"))
        n = folders.count()
        if n == 0:
            return reduce(DataFrame.unionByName, levels)
        folders = folders.repartition(min(n, 1_000))


def _read_files(uri: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(names: list[str], contents: list[bytes]) -> pa.RecordBatch:
        lengths = pa.array(map(len, contents), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), lengths, pa.array(contents, pa.binary())], ["relative_path", "length", "content"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = pafs.FileSystem.from_uri(uri)
        for batch in batches:
            names, contents, size = [], [], 0
            for name in batch["relative_path"].to_pylist():
                with filesystem.open_input_stream(f"{base.rstrip('/')}/{name}", compression=None) as stream:
                    contents.append(stream.read())
                names.append(name)
                size += len(contents[-1])
                if size >= BATCH_BYTES:
                    yield rows(names, contents)
                    names, contents, size = [], [], 0
            yield rows(names, contents)

    return run


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """All files under ``root`` with their exact bytes, hidden and empty ones included."""
    fs, jroot = hadoop_fs(spark, root)
    uri = arrow_uri(spark, root) if fs.getFileStatus(jroot).isDirectory() else None
    if uri is None:
        return scan_files_with_spark(spark, root)
    files = _find_files(spark, uri)
    n, size = files.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    parts = max(spark.sparkContext.defaultParallelism, n // TASK_FILES, size // TASK_BYTES)
    prefix = fs.makeQualified(jroot).toString().rstrip("/") + "/"
    return files.select("relative_path").repartition(parts).mapInArrow(
        _read_files(uri), "relative_path string, length bigint, content binary"
    ).select(F.concat(F.lit(prefix), "relative_path").alias("path"), "relative_path", "length", "content")


def write_files(df: DataFrame, root: str) -> None:
    """Write the text ``value`` of each row to a file of its own, in the row's ``folder`` under the new folder ``root``.

    A task's files appear among the others when they are whole, so a repeated
    task does no harm, and ``root`` gets its name once all files are there.
    """
    spark = df.sparkSession
    if path_exists(spark, root):
        raise FileExistsError(f"folder already exists: {root}")
    work = f"{root.rstrip('/')}-unfinished-{uuid.uuid4().hex[:12]}"
    fs, jwork = hadoop_fs(spark, work)
    done, attempts = (spark._jvm.org.apache.hadoop.fs.Path(jwork, name) for name in ("done", "attempts"))
    fs.mkdirs(done)
    fs.mkdirs(attempts)
    uri = arrow_uri(spark, work)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = pafs.FileSystem.from_uri(uri)
        made, n, task = set(), 0, TaskContext.get()
        for batch in batches:
            for folder, value in zip(batch["folder"].to_pylist(), batch["value"]):
                if folder not in made:
                    filesystem.create_dir(f"{base}/done/{folder}")
                    made.add(folder)
                attempt = f"{base}/attempts/{task.taskAttemptId()}"
                with filesystem.open_output_stream(attempt, compression=None) as stream:
                    stream.write(value.as_buffer())
                filesystem.move(attempt, f"{base}/done/{folder}/part-{task.partitionId():05d}-{n:07d}.txt")
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64())], ["n"])

    df.select("folder", "value").mapInArrow(write, "n bigint").agg(F.sum("n")).collect()
    fs.create(spark._jvm.org.apache.hadoop.fs.Path(done, "_SUCCESS"), False).close()
    if not fs.rename(done, hadoop_fs(spark, root)[1]):
        raise OSError(f"the files are complete in {work}/done, but cannot be moved to {root}")
    fs.delete(jwork, True)


def list_files(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """Every file under ``root`` (recursive, hidden and empty ones included)."""
    fs, jpath = hadoop_fs(spark, root)
    found = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        status = it.next()
        found.append((status.getPath().toString(), int(status.getLen())))
    return found


def _read_with_arrow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        contents = []
        for uri in pdf["path"]:
            if uri.startswith("file:") and not uri.startswith("file://"):
                uri = "file://" + uri[len("file:"):]
            filesystem, inner = pafs.FileSystem.from_uri(quote(uri, safe=":/@"))
            with filesystem.open_input_stream(inner, compression=None) as stream:
                contents.append(stream.read())
        yield pdf.assign(content=contents)


def _same_form(path: str) -> str:
    """``file:///x`` and ``file:/x`` name the same local file."""
    return re.sub(r"^file:/+", "file:/", path)


def scan_files_with_spark(spark: SparkSession, root: str) -> DataFrame:
    """The same as :func:`scan_files`, for file systems that only Spark reaches.

    Ordinary files are listed and read by ``binaryFile`` in the JVM. Only
    the files it skips (empty or hidden names), found by comparing a
    Hadoop listing with the source's own file index, pass through the
    Spark driver as paths; hidden non-empty ones are then read by tasks.
    """
    fs, jroot = hadoop_fs(spark, root)
    prefix = fs.makeQualified(jroot).toString().rstrip("/") + "/"
    visible = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select("path", "length", "content")
        .where(F.col("length") > 0)
    )
    indexed = {_same_form(unquote(p)) for p in visible.inputFiles()}
    skipped = [(p, n) for p, n in list_files(spark, root) if n == 0 or _same_form(p) not in indexed]
    both = visible
    if skipped:
        listed = spark.createDataFrame(skipped, "path string, length bigint")
        empty = listed.where(F.col("length") == 0).select("path", "length", F.lit(b"").cast("binary").alias("content"))
        hidden = listed.where(F.col("length") > 0).mapInPandas(_read_with_arrow, "path string, length bigint, content binary")
        both = visible.unionByName(empty).unionByName(hidden)
    return both.select(
        "path",
        F.expr(f"substring(path, {len(prefix) + 1})").alias("relative_path"),
        "length",
        "content",
    )
