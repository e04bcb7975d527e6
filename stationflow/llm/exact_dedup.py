"""Exact duplicates: an extendible-hash index of texts on shared files.

A text's key is the 64-bit hash of its normalised form.  Keys are dealt to
buckets by their leading bits.  The directory starts with one bucket and
doubles as long as a bucket holds more distinct keys than fit; only overfull
buckets are split.  Each bucket is a folder of its own, and the tasks that
write the index own ranges of keys.  Texts whose keys collide are chained in
their bucket as separate entries: entries are told apart by the bytes of the
normalised text, never by the key alone.

A row finds its entry through the directory, in its bucket, by its key.  Only
where a chain holds several entries does more decide, the text's SHA-256, which
spares moving every text a second time.

Copies are combined before anything is shuffled, so a text that fills a
third of the table costs one row per task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationflow.llm.common import BLANKS, stored
from stationflow.session import read_table, run_dir

#: Distinct keys that fit a bucket, and the most leading bits the directory uses.
BUCKET_KEYS = 100_000
MAX_DEPTH = 14


class Index(NamedTuple):
    """The directory (cell, depth, bucket), the entries, and the bits of a cell."""

    directory: DataFrame
    entries: DataFrame
    max_depth: int


def text_key(body: str) -> Column:
    return F.xxhash64(body)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
        .select("doc_id", F.char_length("text").alias("chars"), F.regexp_replace("text", BLANKS, "").alias("body"))
        .withColumn("key", text_key("body"))
    )


def _in_buckets(rows: DataFrame, directory: DataFrame, max_depth: int) -> DataFrame:
    """``rows`` with the depth and bucket of their key.  The directory has at most
    ``2 ** max_depth`` rows, so every task can hold it."""
    cell = F.shiftrightunsigned("key", 64 - max_depth)
    return rows.withColumn("cell", cell).join(F.broadcast(directory), "cell").drop("cell")


def bucket_directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS, max_depth: int = MAX_DEPTH) -> DataFrame:
    """The directory over a column ``key``: (cell, depth, bucket).

    A cell is one value of the ``max_depth`` leading bits, so the directory
    has at most ``2 ** max_depth`` rows whatever the table's size.  ``depth``
    is the number of leading bits at which the cell's bucket first fits; a
    bucket still overfull at ``max_depth`` stays whole and just holds more.
    """
    load = (
        keys.groupBy("key").agg(F.lit(1).alias("one"))
        .groupBy(F.shiftrightunsigned("key", 64 - max_depth).alias("cell"))
        .agg(F.count("*").alias("keys"))
    )
    doubled = load.select("cell", "keys", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth")).withColumn(
        "bucket", F.expr(f"shiftright(cell, {max_depth} - depth)")
    )
    held = F.sum("keys").over(Window.partitionBy("depth", "bucket"))
    fits = (held <= bucket_keys) | (F.col("depth") == max_depth)
    return (
        doubled.withColumn("fits", fits).where("fits")
        .groupBy("cell").agg(F.min(F.struct("depth", "bucket")).alias("at"))
        .select("cell", "at.depth", "at.bucket")
    )


def build_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_keys: int = BUCKET_KEYS,
    max_depth: int = MAX_DEPTH,
) -> Index:
    """Write the index of ``docs``: one entry per distinct text.

    Entries have the columns key, text_sha256, keep_id, group_size, depth and bucket.
    Of equal texts the row with the most code points in its original text is kept,
    then the smallest id, be it a number or a text; a row without an id comes last.
    A null text counts as empty.
    """
    texts = _texts(docs, id_col, text_col)
    directory = stored(bucket_directory(texts, bucket_keys, max_depth), "exact_dedup_directory")
    best = F.min(F.struct((-F.col("chars")).alias("shortness"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    chained = texts.groupBy("key", "body").agg(best.alias("best"), F.count("*").alias("group_size")).select(
        "key", F.sha2("body", 256).alias("text_sha256"), F.col("best.doc_id").alias("keep_id"), "group_size"
    )
    entries = _in_buckets(chained, directory, max_depth)
    path = run_dir(docs.sparkSession, "exact_dedup_index")
    owned = entries.repartitionByRange("depth", "bucket", "key").sortWithinPartitions("depth", "bucket", "key")
    owned.write.partitionBy("depth", "bucket").parquet(path)
    return Index(directory, docs.sparkSession.read.schema(entries.schema).parquet(path), max_depth)


def find_copies(docs: DataFrame, index: Index, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Look every row of ``docs`` up in ``index``: one row per row whose text it holds.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.  Rows that
    repeat an id are copies of one another and share its ``kept``.
    """
    texts = _texts(docs, id_col, text_col).select("doc_id", "key", F.sha2("body", 256).alias("text_sha256"))
    rows = _in_buckets(texts, index.directory, index.max_depth)
    return rows.join(index.entries, ["depth", "bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, up to white space, and which one stays."""
    docs = read_table(spark, data_dir, "documents")
    return find_copies(docs, build_index(docs))


#: The same result in SQL, for tests.
EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
), ranked AS (
    SELECT doc_id, body,
           first_value(doc_id) OVER (PARTITION BY body ORDER BY length(text) DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY body) AS group_size
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256
FROM ranked
"""
