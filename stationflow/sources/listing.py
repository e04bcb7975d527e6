"""Finding and reading many small files, with the work shared by all tasks.

Listing opens no file, and reading takes the files of a listing, so a job that
leaves out files it has seen before reads new content only.  Unlike Spark's own
readers, both see files that hold nothing.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from fnmatch import fnmatch
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTED = pa.schema([("source_file", pa.string()), ("modified", pa.timestamp("us", "UTC")), ("size", pa.int64())])
LISTED_DDL = "source_file string, modified timestamp, size long"

#: What one task reads of many files' texts, about.
TASK_BYTES = 32 << 20


def _open(root: str) -> tuple[fs.FileSystem, str]:
    url = urlparse(root)
    if url.scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(url.path)
    return fs.FileSystem.from_uri(root)


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every file at any depth under ``root`` whose name matches ``glob``:
    source_file (its path relative to ``root``), modified and size.

    The driver lists ``root`` itself; each folder in it is listed by a task.
    Hidden files and folders, whose names start with "_" or ".", are left out.
    """
    system, base = _open(root)
    shown = lambda path: not any(p.startswith(("_", ".")) for p in os.path.relpath(path, base).split("/"))

    def rows(found) -> pa.RecordBatch:
        kept = [f for f in found if f.is_file and shown(f.path) and fnmatch(f.base_name, glob)]
        columns = [[os.path.relpath(f.path, base) for f in kept], [f.mtime for f in kept], [f.size for f in kept]]
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, LISTED)], schema=LISTED)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _open(root)
        for batch in batches:
            for folder in batch["folder"].to_pylist():
                yield rows(system.get_file_info(fs.FileSelector(folder, recursive=True)))

    top = system.get_file_info(fs.FileSelector(base, allow_not_found=True))
    folders = [(f.path,) for f in top if not f.is_file]
    here = spark.createDataFrame(rows(top).to_pandas(), LISTED_DDL) if any(f.is_file for f in top) else None
    spread = spark.createDataFrame(folders, "folder string").repartition(max(1, min(len(folders), 1000)), "folder")
    below = spread.mapInArrow(listed, LISTED_DDL)
    return below if here is None else below.unionByName(here)


def read_texts(files: DataFrame, root: str) -> DataFrame:
    """``files``, rows of a listing of ``root``, with their whole text as ``body``.
    Bytes that aren't UTF-8 become replacement characters.

    The tasks are counted out by the files' sizes: left to itself, Spark goes by the
    listing, whose few bytes it would give to a single task.
    """
    names = [f.name for f in files.schema]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(root)
        for batch in batches:
            for i, name in enumerate(batch["source_file"].to_pylist()):
                with system.open_input_stream(f"{base}/{name}") as file:
                    body = file.read().decode(errors="replace")
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, pa.array([body])], [*names, "body"])

    total = files.agg(F.sum("size")).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, math.ceil(total / TASK_BYTES))
    return files.repartition(tasks, "source_file").mapInArrow(read, files.schema.add("body", "string"))
