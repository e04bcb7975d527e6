"""Importance resampling against a plain computation, and its checksums against zlib."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from stationflow.llm import importance
from tests.llm.rows import documents, odd


def plain(docs, target, longest=1, buckets=10_000, min_words=20, percent=10, seed=2024):
    """The same draw, one feature at a time."""

    def hashes(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(r.encode()) % buckets for r in runs], len(words)

    found = [(i, *hashes(t)) for i, t in docs]
    s = Counter(b for _, f, _ in found for b in f)
    t = Counter(b for text in target for b in hashes(text)[0])
    n, m = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * n / ((s[b] + 1) * m)))
    rows = []
    for i, f, words in found:
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= min_words))
    fit = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    rank = {id(r): k for k, r in enumerate(fit[: percent * len(fit) // 100], 1)}
    return Counter((*r[:4], rank.get(id(r))) for r in rows)


def test_checksums_of_spans_of_every_length(monkeypatch):
    monkeypatch.setattr(importance, "CHUNK", 1000)
    data = np.random.default_rng(3).integers(0, 256, 5000, np.uint8)
    ends = np.array([*range(1, 600), 5000, 5000, 4000])
    begins = np.array([*(e // 3 for e in range(1, 600)), 0, 4999, 3872])
    got = importance.span_checksums(data, begins, ends)
    assert got.tolist() == [zlib.crc32(data[b:e].tobytes()) for b, e in zip(begins, ends)]


def test_benchmark_like_documents_equal_a_plain_draw(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = importance.benchmark_like_documents(spark, folder)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == plain(docs, target)


def test_odd_texts_and_runs_of_words(spark, monkeypatch):
    monkeypatch.setattr(importance, "CHUNK", 50)
    words = documents(spark, ["Ä b-C  d\x7fé", "", "ñandú " * 30, "x" * 1000 + " y", "one TWO\tthree"])
    docs = odd(spark).unionByName(words)
    target = documents(spark, ["one two three", None, "ñandú ñandú"])
    settings = dict(longest=3, buckets=97, min_words=3, percent=50, seed=5)
    got = importance.resample(docs, target, **settings).collect()
    pairs = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    want = plain(pairs, [r.text for r in target.collect()], **settings)
    # Rows that repeat an id may swap ranks when they also share a score.
    assert Counter(map(tuple, got)) == want


def test_empty_tables(spark):
    docs = odd(spark)
    assert importance.resample(docs.limit(0), docs).count() == 0
    untargeted = importance.resample(docs, docs.limit(0), min_words=0, percent=100).collect()
    assert sorted(r.rank for r in untargeted) == list(range(1, docs.count() + 1))
