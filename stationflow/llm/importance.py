"""Choosing documents that read like a target collection.

A text's features are its words and runs of words, hashed into buckets.  A
bucket's gain says how much more often the target collection uses it than the
documents do, and a document's weight is the sum of its features' gains.  With
Gumbel noise added to the weights, the highest scores are a sample without
replacement in which a document's odds follow its importance.

The hash is CRC-32.  Because the checksum is linear, each byte adds a value that
depends only on the byte and its distance from the end.  These values are looked
up in one table for all bytes of many texts and combined per feature.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from pyspark.sql.window import Window

from stationflow.llm.common import small_batches, stored
from stationflow.session import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

#: Bytes of a span that one table covers; longer spans take several steps.
BLOCK = 128
#: Bytes of features, and of whole texts, that are hashed at once.
CHUNK = 4_000_000
_FULL = np.uint32(0xFFFFFFFF)


@cache
def checksum_tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds, by its distance from the end and its value (flattened),
    and what the starting register has become after 0 to ``BLOCK`` bytes."""
    near = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    rows = [near]
    while len(rows) < BLOCK:
        rows.append((rows[-1] >> np.uint32(8)) ^ near[rows[-1] & np.uint32(255)])
    starts = [zlib.crc32(bytes(n)) ^ 0xFFFFFFFF for n in range(BLOCK + 1)]
    return np.concatenate(rows), np.array(starts, np.uint32)


def _block_sums(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The combined contributions of each span of at most ``BLOCK`` bytes."""
    table, _ = checksum_tables()
    sums = np.empty(len(begins), np.uint32)
    before = np.concatenate([[0], np.cumsum(ends - begins)])
    at = 0
    while at < len(begins):
        to = max(at + 1, int(np.searchsorted(before, before[at] + CHUNK, "right")) - 1)
        sizes, first = ends[at:to] - begins[at:to], before[at:to] - before[at]
        place = np.arange(before[to] - before[at]) + np.repeat(begins[at:to] - first, sizes)
        distance = np.repeat(ends[at:to] - 1, sizes) - place
        sums[at:to] = np.bitwise_xor.reduceat(table[distance * 256 + data[place]], first)
        at = to
    return sums


def span_checksums(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span ``data[begin:end]``; no span is empty, and spans
    may overlap.  A span longer than ``BLOCK`` is folded block by block: the
    register so far acts like four more bytes at the head of the next block."""
    table, starts = checksum_tables()
    blocks = -(-(ends - begins) // BLOCK)
    first = np.cumsum(blocks) - blocks
    step = np.arange(blocks.sum()) - np.repeat(first, blocks)
    until = np.repeat(ends - (blocks - 1) * BLOCK, blocks) + step * BLOCK
    since = np.where(step == 0, np.repeat(begins, blocks), until - BLOCK)
    sums = _block_sums(data, since, until)
    register = starts[until[first] - begins] ^ sums[first]
    open_spans = np.flatnonzero(blocks > 1)
    done = 1
    while len(open_spans):
        r = register[open_spans].astype(np.int64)
        for i in range(4):
            byte = (r >> (8 * i)) & 255
            part = table[(BLOCK - 1 - i) * 256 + byte]
            moved = part if i == 0 else moved ^ part
        register[open_spans] = moved ^ sums[first[open_spans] + done]
        done += 1
        open_spans = open_spans[blocks[open_spans] > done]
    return register ^ _FULL


def _word_bytes() -> np.ndarray:
    """By byte: the byte a word holds for it, A-Z lower-cased; 0 between words."""
    table = np.zeros(256, np.uint8)
    for first, last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[first : last + 1] = np.arange(first, last + 1)
    table[0x41:0x5B] = table[0x61:0x7B]
    return table


WORD_BYTES = _word_bytes()


def features(data: np.ndarray, offsets: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The checksums of all runs of 1 to ``longest`` words of texts that lie end to
    end, the text of each, and how many words each text has."""
    data = WORD_BYTES[data]
    inside = data != 0
    after, before = np.zeros(len(data), bool), np.zeros(len(data), bool)
    after[1:], before[:-1] = inside[:-1], inside[1:]
    begin_of_text, end_of_text = offsets[:-1], offsets[1:]
    filled = begin_of_text < end_of_text
    after[begin_of_text[filled]] = False
    before[end_of_text[filled] - 1] = False
    begins, ends = np.flatnonzero(inside & ~after), np.flatnonzero(inside & ~before) + 1
    text = np.searchsorted(end_of_text, begins, "right")
    words = np.bincount(text, minlength=len(begin_of_text))
    if not len(begins):
        return np.zeros(0, np.uint32), text, words
    if longest > 1:  # words end to end with one space between them
        sizes = ends - begins
        new_begins = np.cumsum(sizes + 1) - sizes - 1
        joined = np.full(int(new_begins[-1] + sizes[-1]), 0x20, np.uint8)
        joined[np.arange(sizes.sum()) + np.repeat(new_begins - np.cumsum(sizes) + sizes, sizes)] = data[inside]
        data, begins, ends = joined, new_begins, new_begins + sizes
    sums, texts = [], []
    for run in range(1, min(longest, len(begins)) + 1):
        whole = text[: len(text) - run + 1] == text[run - 1 :]
        sums.append(span_checksums(data, begins[: len(whole)][whole], ends[run - 1 :][whole]))
        texts.append(text[: len(whole)][whole])
    return np.concatenate(sums), np.concatenate(texts), words


def _pieces(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts of at most ``CHUNK`` bytes, or of one text."""
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK, "right")) - 1)
        yield at, to
        at = to


def hashed_features(texts: pa.Array, longest: int, buckets: int) -> tuple[pa.Array, pa.Array]:
    """Per text the buckets of its features, and its number of words."""
    column = texts.fill_null("").cast(pa.large_binary())
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    found, sizes, words = [], [], []
    for at, to in _pieces(offsets):
        own = offsets[at : to + 1] - offsets[at]
        sums, text, n = features(data[offsets[at] : offsets[to]], own, longest)
        found.append((sums % np.uint32(buckets)).astype(np.int32)[np.argsort(text, kind="stable")])
        sizes.append(np.bincount(text, minlength=to - at))
        words.append(n)
    ends = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
    held = np.concatenate([np.zeros(0, np.int32), *found])
    return pa.ListArray.from_arrays(ends, held), pa.array(np.concatenate([[0], *words])[1:].astype(np.int64))


def bucket_lists(docs: DataFrame, id_col: str, text_col: str, longest: int, buckets: int) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words and the buckets of its features."""
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, words = hashed_features(batch["text"], longest, buckets)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], words, lists], ["doc_id", "n_words", "buckets"])

    schema = texts.select("doc_id").schema.add("n_words", "long").add("buckets", ArrayType(IntegerType()))
    return texts.mapInArrow(hashed, schema)


def bucket_counts(lists: DataFrame, buckets: int, name: str) -> DataFrame:
    """How many features fell into each bucket, as ``name``; each task adds up its own first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch["buckets"].flatten().to_numpy(zero_copy_only=False), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    partial = lists.select("buckets").mapInArrow(counted, "bucket long, n long")
    return partial.groupBy("bucket").agg(F.sum("n").alias(name))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Each bucket's gain: a thousand times the logarithm of its share of the
    target's features over its share of the corpus', one feature added to every
    bucket, rounded down."""
    counts = (
        corpus.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
        .join(bucket_counts(corpus, buckets, "s"), "bucket", "left")
        .join(bucket_counts(target, buckets, "t"), "bucket", "left")
        .fillna(0, ["s", "t"]).orderBy("bucket").toPandas()  # one row per bucket
    )
    s, t = counts["s"].to_numpy(np.float64), counts["t"].to_numpy(np.float64)
    odds = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def numbered(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with ``place``: 1, 2, 3... in the given order.

    The rows are range-partitioned and sorted, so each task numbers its own; the
    sizes of the earlier partitions are then added.
    """
    own = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "numbered_rows",
    )
    part = F.shiftright("place", 33)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = own.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return own.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("place", F.col("start") + within + 1).drop("part", "start")


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
    longest: int = LONGEST_RUN, buckets: int = BUCKETS, min_words: int = MIN_WORDS, percent: int = PERCENT, seed: int = SEED,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_features, weight, score and rank.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn, highest scores first and ties by the smaller id; ``rank`` is null
    for the others.  The noise depends on ``seed`` and the id alone, so reruns
    draw the same documents.  Null texts count as empty and weigh 0.  Rows that
    repeat an id are separate documents with the same noise.  An empty target
    makes every word of the corpus count against a document alike.
    """
    corpus = stored(bucket_lists(docs, id_col, text_col, longest, buckets), "corpus_features")
    wanted = bucket_lists(target.withColumn("_id", F.lit(0)), "_id", target_text_col, longest, buckets)
    gains = bucket_gains(corpus, wanted, buckets)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["buckets"]
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(sizes)
            total = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy(zero_copy_only=False)])])
            columns = [batch["doc_id"], batch["n_words"], pa.array(sizes), pa.array(total[ends] - total[ends - sizes])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    schema = corpus.select("doc_id", "n_words").schema.add("n_features", "long").add("weight", "long")
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(chance, 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))
    scored = corpus.mapInArrow(weighed, schema).withColumns({"score": F.col("weight") + noise, "fit": F.col("n_words") >= min_words})
    order = [F.col("fit").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    placed = numbered(scored, *order)
    drawn = placed.agg(F.floor(F.count_if("fit") * percent / 100).alias("drawn"))
    rank = F.when(F.col("fit") & (F.col("place") <= F.col("drawn")), F.col("place"))
    return placed.crossJoin(F.broadcast(drawn)).select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they read like the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
