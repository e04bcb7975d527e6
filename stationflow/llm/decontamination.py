"""Benchmark decontamination: test items found in documents despite edits.

Texts are compared in lower case with every run of punctuation and white
space as one space.  An item with an error budget of k edits is cut into
k + 1 pieces; wherever the item occurs with at most k edits, one piece is
unharmed.  An automaton over all pieces finds those places in one pass over a
document, and Myers' bit-parallel algorithm measures the edit distance there.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.common import small_batches
from stationflow.session import read_table

#: Edits allowed, as a share of an item's characters.
ERROR_SHARE = 0.08
#: Items of fewer words match nothing: "yes" or "42" stands in any text.
MIN_WORDS = 5
#: Characters of items that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000

_APART = re.compile(r"[\W_]+")


def normalised(text: str | None) -> str:
    """Lower case, one space for what isn't a letter or digit, also at both ends."""
    return f" {_APART.sub(' ', (text or '').lower()).strip()} "


def nearest(pattern: str, text: str) -> tuple[int, int]:
    """The fewest edits that turn ``pattern`` into some part of ``text``, and
    where the first such part ends.  One machine word operation handles a
    whole column of the distance table."""
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    up, down, score = full, 0, len(pattern)
    best, end = score, 0
    for j, c in enumerate(text, 1):
        same = places.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(level | up) & full, up & level
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~((same | down) | rise) & full, rise & (same | down)
        if score < best:
            best, end = score, j
    return best, end


class LeakFinder:
    """Finds items, given as (id, text), in texts.  Items of fewer than
    ``min_words`` words match nothing."""

    def __init__(self, items: list[tuple[object, str]], error_share: float = ERROR_SHARE, min_words: int = MIN_WORDS):
        self.items = [(key, pattern) for key, text in items if len((pattern := normalised(text)).split()) >= max(1, min_words)]
        self.budgets = [int(len(pattern) * error_share) for _, pattern in self.items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (_, pattern) in enumerate(self.items):
            parts = self.budgets[i] + 1
            cuts = [k * len(pattern) // parts for k in range(parts + 1)]
            for begin, end in zip(cuts, cuts[1:]):
                pieces.setdefault(pattern[begin:end], []).append((i, begin))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def leaks(self, text: str | None) -> dict[int, int]:
        """Fewest edits by item (its place in ``items``) found in ``text``."""
        found: dict[int, int] = {}
        if not text or not self.items:
            return found
        text, tried = normalised(text), set()
        for last, (length, places) in self.automaton.iter(text):
            for i, offset in places:
                budget, pattern = self.budgets[i], self.items[i][1]
                # Nearby hits of one item share a stretch of text.
                stretch = (last + 1 - length - offset) // (budget + 1)
                if found.get(i) == 0 or (i, stretch) in tried:
                    continue
                tried.add((i, stretch))
                begin = stretch * (budget + 1) - budget
                edits, _ = nearest(pattern, text[max(0, begin) : begin + len(pattern) + 3 * budget + 1])
                if edits <= min(budget, found.get(i, budget)):
                    found[i] = edits
        return found


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    block, chars = [], 0
    for key, text in items.select(id_col, text_col).toLocalIterator():
        block.append((key, text))
        chars += len(text or "")
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def _finder(spark: SparkSession, block: list, error_share: float, min_words: int) -> Callable[[], LeakFinder]:
    shared = spark.sparkContext.broadcast(block)  # at most BLOCK_CHARS and one item
    return lambda: LeakFinder(shared.value, error_share, min_words)


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", error_share: float = ERROR_SHARE, min_words: int = MIN_WORDS,
) -> DataFrame:
    """Which documents hold which items: doc_id, item_id, edits.

    One row per row of ``docs`` and item found in it; null and empty texts
    give none, nor do items of fewer than ``min_words`` words.  Items are taken in blocks of bounded size, one pass over the
    documents each.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = texts.select("doc_id").schema.add("item_id", items.schema[item_col].dataType).add("edits", "integer")
    item_type = items.select(item_col).limit(0).toArrow().schema.field(0).type
    found = None
    for block in _blocks(items, item_col, item_text_col):
        finder = _finder(spark, block, error_share, min_words)

        def search(batches: Iterator[pa.RecordBatch], finder=finder) -> Iterator[pa.RecordBatch]:
            known = finder()
            for batch in batches:
                hits = [(row, known.items[i][0], edits) for row, text in enumerate(batch["text"].to_pylist()) for i, edits in sorted(known.leaks(text).items())]
                rows, keys, edits = zip(*hits) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(keys, item_type), pa.array(edits, pa.int32())],
                    ["doc_id", "item_id", "edits"],
                )

        part = texts.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaks(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    error_share: float = ERROR_SHARE, min_words: int = MIN_WORDS,
) -> DataFrame:
    """``docs`` without the rows whose text holds an item."""
    small_batches(docs.sparkSession)
    for block in _blocks(items, item_col, item_text_col):
        finder = _finder(docs.sparkSession, block, error_share, min_words)

        def clean(batches: Iterator[pa.RecordBatch], finder=finder) -> Iterator[pa.RecordBatch]:
            known = finder()
            for batch in batches:
                free = pa.array([not known.leaks(text) for text in batch[text_col].to_pylist()], pa.bool_())
                yield batch.filter(free)

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark's passages, word for word or edited."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
