"""What the text operators share: words, batches and shared folders."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.session import run_dir

#: Characters that separate words, as a regular expression.
BLANKS = r"[\x20\x09-\x0D]+"
#: Rows of one Arrow batch: a thousand very long texts still fit a worker.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python workers in batches of bounded size."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared folder and read again, so
    that later steps neither repeat its work nor depend on lost executors."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def mounted_path(url: str) -> str:
    """The file system path of a shared folder that every machine mounts.

    Raises ValueError for a folder that only Spark's own readers reach.
    """
    parts = urlparse(url)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{url} is not a mounted folder: memory-mapped files need one")
    return unquote(parts.path) if parts.scheme else url


def remainder_of_id(column: str, divisor: int):
    """crc32 of an id's text, modulo ``divisor``: a fixed split of the rows."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(0)) % divisor


def row_key(docs: DataFrame, id_col: str):
    """A row's id, or for a row without one a hash of all it holds."""
    return F.coalesce(F.col(id_col), F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns)))


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def text_bytes(column: pa.Array) -> list[bytes]:
    """Whole texts as UTF-8 bytes with A-Z lower-cased; null is empty."""
    return [(x or b"").lower() for x in column.cast(pa.binary()).to_pylist()]


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of a text's words, in order."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the murmur3 finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x
