"""Text quality: a linear classifier with naive Bayes features.

A text is the set of the n-grams (one to three) of its words and of their
shapes, hashed to a fixed number of dimensions.  Words count whole, in lower
case and without the punctuation around them.  A shape keeps a word's case and
punctuation but not its letters, and marks a word that repeats the one before
it.  Each indicator is scaled by the log-count ratio of its n-gram between the two classes; on
these features a linear support-vector machine is fitted by dual coordinate
descent.  Its margin becomes a probability through a logistic curve fitted on
labelled texts that the machine did not see.

The fit runs on the Spark driver over a sample of at most ``SAMPLE`` labelled
texts with ``SAMPLE_GRAMS`` n-grams.  Scoring covers every text, in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationflow.llm.common import mixed, remainder_of_id, small_batches, stored
from stationflow.session import read_table

#: Most labelled texts that the fit uses, and most n-grams of all of them together,
#: which bounds the driver's memory however long the texts are.
SAMPLE, SAMPLE_GRAMS = 12_000, 20_000_000
#: Dimensions that n-grams are hashed to: first those of shapes, then those of
#: words, of which there are far more.
SHAPE_DIMENSIONS, WORD_DIMENSIONS = 1 << 18, 1 << 22
DIMENSIONS = SHAPE_DIMENSIONS + WORD_DIMENSIONS
#: A text is predicted good from this score on.
THRESHOLD = 0.3

_SHAPES = bytes.maketrans(
    bytes(range(256)),
    bytes(65 if 65 <= c <= 90 else 97 if 97 <= c <= 122 or c >= 128 else 48 if 48 <= c <= 57 else c for c in range(256)),
)
_RUN = re.compile(rb"(.)\1+", re.DOTALL)
_AROUND = re.compile(r"^[\W_]+|[\W_]+$")
#: Distinct words whose codes a task remembers before it starts anew.
_REMEMBERED = 500_000


class WordCodes(dict):
    """Codes of words, worked out once per distinct word: eight bytes for the
    shape and eight for the word itself."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        shape = _RUN.sub(rb"\1", word.translate(_SHAPES))
        lower = word.decode("utf-8", "replace").lower()
        code = self[word] = shape[:8].ljust(8, b"\0") + xxhash.xxh3_64_digest(_AROUND.sub("", lower) or lower)
        return code


def hashed_ngrams(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """The sorted distinct dimensions of the n-grams of a text's codes, and of
    one that every text has."""
    pairs = mixed(codes[:-1]) + codes[1:] * np.uint64(3)
    triples = mixed(pairs[:-1]) + codes[2:] * np.uint64(5)
    grams = mixed(np.concatenate([codes, pairs, triples, np.zeros(1, np.uint64)]))
    found = np.sort((grams % np.uint64(dimensions)).astype(np.uint32))
    return found[np.append(True, found[1:] != found[:-1])]


def ngram_indicators(text: bytes, codes: WordCodes) -> np.ndarray:
    """The sorted distinct dimensions of a text's n-grams, whole text."""
    words = text.split()
    shapes, whole = np.frombuffer(b"".join(map(codes.__getitem__, words)), np.uint64).reshape(-1, 2).T.copy()
    if len(words) > 1:
        repeats = np.fromiter(map(bytes.__eq__, words[1:], words), bool, len(words) - 1)
        shapes[1:][repeats] = 1
    return np.concatenate([hashed_ngrams(shapes, SHAPE_DIMENSIONS), hashed_ngrams(whole, WORD_DIMENSIONS) + np.uint32(SHAPE_DIMENSIONS)])


@dataclass
class QualityModel:
    """Weights by dimension (log-count ratios folded in), and the curve that
    turns a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        sums = np.add.reduceat(self.weights[np.concatenate(texts)].astype(np.float64), np.cumsum(sizes) - sizes) if texts else np.zeros(0)
        margins = sums / np.sqrt(sizes) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -35, 35)))


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per dimension, the log ratio of its share among good and bad texts."""
    counts = np.full((2, DIMENSIONS), smoothing, np.float32)
    for x, y in zip(texts, good):
        counts[0 if y else 1][x] += 1  # a text's dimensions are distinct
    counts /= counts.sum(1, np.float64, keepdims=True)
    np.log(counts, out=counts)
    return counts[0] - counts[1]


def dual_coordinate_descent(
    texts: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0, passes: int = 12, seed: int = 0
) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss machine over scaled indicators.

    Each step solves one text's dual variable exactly, within 0 and ``cost``.
    """
    signs = np.where(good, 1.0, -1.0)
    scaled = lambda x: ratios[x] / np.sqrt(len(x))  # worked out anew each time, to save memory
    norms = np.array([v @ v + 1.0 for v in map(scaled, texts)])
    alpha, weights, bias = np.zeros(len(texts)), np.zeros(DIMENSIONS), 0.0
    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(texts)):
            x, v, sign = texts[i], scaled(texts[i]), signs[i]
            gradient = sign * (weights[x] @ v + bias) - 1
            now = min(max(alpha[i] - gradient / norms[i], 0.0), cost)
            if now != alpha[i]:
                step = (now - alpha[i]) * sign
                weights[x] += step * v
                bias += step
                alpha[i] = now
    return (weights * ratios).astype(np.float32), bias


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins (Newton's
    method, with the usual smoothed targets so that neither runs away)."""
    n = good.sum(), (~good).sum()
    targets = np.where(good, (n[0] + 1) / (n[0] + 2), 1 / (n[1] + 2))
    x = np.stack([margins, np.ones(len(margins))], 1)
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -35, 35)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-3
        at = at + np.clip(np.linalg.solve(hessian, x.T @ (targets - p) - 1e-3 * (at - [1.0, 0.0])), -2, 2)
    return float(at[0]), float(at[1])


def fit(texts: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on four fifths of the sample, set the curve on the last fifth.

    With labels of one kind only, every text gets that kind's smoothed share.
    """
    good = np.asarray(good, bool)
    held = np.arange(len(texts)) % 5 == 4
    if min(good[~held].sum(), (~good[~held]).sum()) == 0:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(DIMENSIONS), 0.0, 0.0, float(np.log(share / (1 - share))))
    part = [x for x, out in zip(texts, held) if not out]
    weights, bias = dual_coordinate_descent(part, good[~held], log_count_ratios(part, good[~held]))
    model = QualityModel(weights, bias, 1.0, 0.0)
    rest = [x for x, out in zip(texts, held) if out]
    if rest:
        margins = np.array([weights[x].sum(dtype=np.float64) / np.sqrt(len(x)) + bias for x in rest])
        model.slope, model.offset = fit_curve(margins, good[held])
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE, sample_grams: int = SAMPLE_GRAMS) -> QualityModel:
    """Fit on at most ``sample`` labelled rows of ``docs``, chosen by a hash of
    the id, and on no more of them than have ``sample_grams`` n-grams together.
    Rows with a null label or without a document are passed over; an id labelled
    twice counts once."""
    small_batches(docs.sparkSession)
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("doc_id")).agg(F.max(label_col).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            found = [ngram_indicators(x or b"", codes).tobytes() for x in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"].cast(pa.int64()), pa.array(found, pa.binary())], ["doc_id", "label", "grams"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    # The sample has a fixed number of rows, so it can be broadcast.
    found = stored(texts.join(F.broadcast(chosen), "doc_id").mapInArrow(indicators, f"doc_id {kind}, label long, grams binary"), "quality_sample")
    in_order = Window.orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("grams"))
    sizes = found.select("doc_id", F.xxhash64("doc_id", "grams").alias("row"), (F.sum(F.octet_length("grams")).over(in_order) / 4).alias("so_far"))
    whole = found.join(F.broadcast(sizes.where(F.col("so_far") <= sample_grams).select("row").distinct()), F.xxhash64("doc_id", "grams") == F.col("row"))
    # One partition at a time, so that only Python holds the sample.
    rows = sorted((r.doc_id, r.grams, r.label == 1) for r in whole.select("doc_id", "grams", "label").coalesce(8).toLocalIterator())
    return fit([np.frombuffer(grams, np.uint32) for _, grams, _ in rows], np.array([good for *_, good in rows], bool))


def classify(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted``
    (1 from ``threshold`` on, else 0) in place of any columns of those names.

    The whole text counts; a null or empty one is scored as a text without
    words.
    """
    small_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # DIMENSIONS numbers

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            texts = [ngram_indicators(x or b"", codes) for x in batch[text_col].cast(pa.binary()).to_pylist()]
            scores = shared.value.score(texts)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                [*kept, "score", "predicted"],
            )

    schema = docs.select(*kept).schema.add("score", "double").add("predicted", "integer")
    return docs.select(*kept).mapInArrow(score, schema)


def drop_poor_texts(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores below ``threshold``."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # DIMENSIONS numbers

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            texts = [ngram_indicators(x or b"", codes) for x in batch[text_col].cast(pa.binary()).to_pylist()]
            yield batch.filter(pa.array(shared.value.score(texts) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the
    labelled ones; the rest are marked ``held_out``."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = remainder_of_id("doc_id", 5) == 0
    model = train(docs, labels.where(~held_out))
    return classify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
