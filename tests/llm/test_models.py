"""The quality classifier and the language model."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from stationflow.llm import language_model, quality
from stationflow.llm.common import word_hashes
from stationflow.llm.compact import HashSet, MonotoneSequence, scaled
from tests.llm.rows import documents, odd


def test_quality_is_learned_for_texts_not_seen(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores = quality.quality_scores(spark, data_dir).where("held_out")
    known = scores.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id").where("quality is not null").collect()
    assert len(known) > 500
    right = sum(r.predicted == r.quality for r in known) / len(known)
    assert right > 0.97
    assert all((r.score >= 0.3) == (r.predicted == 1) and 0 <= r.score <= 1 for r in known)


def test_descent_separates_what_can_be_separated():
    texts = [np.array([0, 1 + k % 3], np.uint32) for k in range(40)] + [np.array([0, 5 + k % 3], np.uint32) for k in range(40)]
    good = np.arange(80) < 40
    weights, bias = quality.dual_coordinate_descent(texts, good, quality.log_count_ratios(texts, good))
    assert all((weights[x].sum() / np.sqrt(len(x)) + bias > 0) == y for x, y in zip(texts, good))


def test_texts_that_differ_only_in_their_words_are_told_apart(spark):
    # Made-up texts: sentences of equal case and punctuation, about two subjects.
    random.seed(5)
    subjects = "cheap pills casino bonus winner jackpot click".split(), "river valley stone bridge meadow harbour forest".split()
    texts = [" ".join(random.choices([*subjects[k % 2], "the", "and", "with", "under"], k=30)).capitalize() + "." for k in range(200)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, k % 2) for k in range(100)], "doc_id long, quality int")
    scored = quality.classify(docs, quality.train(docs, labels), threshold=0.5).where("doc_id >= 100").collect()
    assert [r.predicted for r in scored] == [r.doc_id % 2 for r in scored]


def test_long_texts_stay_within_the_sample(spark):
    texts = [("good words here " if k % 2 else "BAD!! bad?? ") * 20 for k in range(40)] + [" ".join(f"w{k}" for k in range(50_000))]
    labels = spark.createDataFrame([(k, k % 2) for k in range(41)], "doc_id long, quality int")
    docs = documents(spark, texts)
    scores = {r.doc_id: r.score for r in quality.classify(docs, quality.train(docs, labels, sample_grams=10_000)).collect()}
    assert min(scores[k] for k in range(1, 40, 2)) > max(scores[k] for k in range(0, 40, 2))


def test_quality_of_odd_tables(spark):
    docs = odd(spark)
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)] + [(4, 0), (None, 1), (99, 1), (5, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scored = quality.classify(docs, model)
    assert scored.count() == docs.count() and scored.columns[-2:] == ["score", "predicted"]
    assert quality.drop_poor_texts(docs, model, threshold=0.0).count() == docs.count()
    unlabelled = quality.train(docs, labels.limit(0))
    assert {round(r.score, 6) for r in quality.classify(docs, unlabelled).collect()} == {0.5}


def test_sequences_give_back_what_they_hold():
    random.seed(2)
    values = np.sort(np.array([random.randrange(5000) for _ in range(3000)]))
    arrays = MonotoneSequence.arrays(values, "v")
    assert (MonotoneSequence.of(arrays, "v").get(np.arange(3000)) == values).all()
    hashes = np.unique(np.array([random.getrandbits(64) for _ in range(4000)], np.uint64))
    held, absent = hashes[::2], hashes[1::2]
    table = HashSet.of(HashSet.arrays(scaled(held, len(held)), "h"), "h")
    assert (table.find(scaled(held, len(held))) == np.arange(len(held))).all()
    assert (table.find(scaled(absent, len(held))) == -1).all()


@pytest.mark.parametrize("file_chars", [48_000_000, 500])
def test_scores_equal_plain_counting(spark, monkeypatch, file_chars):
    monkeypatch.setattr(language_model, "FILE_CHARS", file_chars)
    random.seed(3)
    texts = [" ".join(random.choices(["The", "cat", "SAT", "on", "a", "mat", "été"], k=random.randint(0, 40))) for _ in range(60)]
    texts += [None, " ", "the the the"]
    docs = documents(spark, texts)
    trie, tokens, distinct = language_model.build_model(docs.where("doc_id < 50"))
    own = [[None, *(w.encode().lower() for w in (t or "").split()), "end"] for t in texts]
    words = Counter(w for o in own[:50] for w in o[1:])
    pairs = Counter(p for o in own[:50] for p in zip(o, o[1:]))
    assert (tokens, distinct) == (sum(words.values()), len(words))
    for row in language_model.score_texts(docs, trie, tokens, distinct).collect():
        o, base, full = own[row.doc_id], 0.0, 0.0
        for before, word in zip(o, o[1:]):
            p = (words[word] + 0.1) / (tokens + 0.1 * (distinct + 1))
            context = words["end" if before is None else before]
            base += math.log10(p)
            full += math.log10((pairs[before, word] + language_model.PRIOR * p) / (context + language_model.PRIOR))
        assert (row.n_tokens, row.n_known) == (len(o) - 1, sum(words[w] > 0 for w in o[1:]))
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(full, abs=2e-4 * len(o))


def test_a_model_of_many_files_keeps_few_open(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FILE_CHARS", 40)
    trie, _, distinct = language_model.build_model(documents(spark, [f"w{k} w{k % 7}" for k in range(90)]))
    words = word_hashes(" ".join(f"w{k}" for k in range(90)).encode())
    expected = trie.counts(words)
    assert trie.files > 12 and distinct == 91 and expected.min() >= 1
    monkeypatch.setattr(language_model, "MOST_OPEN", 3)
    model, before = language_model.Trie(trie.folder, trie.files), len(os.listdir("/proc/self/fd"))
    assert list(model.counts(words)) == list(expected)
    assert len(model.opened) <= 3 and len(os.listdir("/proc/self/fd")) <= before + 4


def test_scores_of_odd_and_empty_tables(spark):
    docs = odd(spark)
    model = language_model.build_model(docs)
    assert language_model.score_texts(docs, *model).count() == docs.count()
    nothing = language_model.build_model(docs.limit(0))
    assert nothing[1:] == (0, 0)
    assert all(r.n_known == 0 and r.score <= 0 for r in language_model.score_texts(docs, *nothing).collect())
    assert language_model.score_texts(docs.limit(0), *model).count() == 0
