"""The mix's targets and what it takes of each document."""

from collections import Counter

import pytest

from stationflow.llm import mixing
from tests.llm.rows import documents, odd


def test_targets_stop_at_twice_a_source_and_share_the_excess(spark):
    # Words by source: a 10, b 100, c 100, d 90; weights 5, 2, 1, 5; 450 words in all.
    docs = documents(spark, ["w " * 10, "w " * 100, "w " * 100, "w " * 90], ["a", "b", "c", "d"])
    plan = {r.doc_id: r for r in mixing.plan_mix(docs).collect()}
    # a and d reach their caps of 20 and 180; b gets 2/3 of the other 250.
    assert [plan[i].target for i in range(4)] == pytest.approx([20, 500 / 3, 250 / 3, 180])
    # Over half of b's second pass and of c's first lie before their targets' ends.
    assert [plan[i].taken for i in range(4)] == [20, 200, 100, 180]


def test_taken_words_add_up_to_the_targets_and_repeat(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    plan = mixing.plan_mix(docs, cell_docs=40)
    rows = plan.collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    taken, longest = Counter(), Counter()
    for r in rows:
        source = (r.source_size, r.target)
        taken[source] += r.taken
        longest[source] = max(longest[source], r["size"])
    assert all(abs(taken[s] - s[1]) <= longest[s] / 2 for s in taken)
    assert [r.taken for r in rows] == [r.taken for r in mixing.plan_mix(docs.repartition(5), cell_docs=40).collect()]
    first = [r.uses[0].position for r in rows if r.uses]
    assert first == sorted(first) and 0 <= first[0] and first[-1] <= 1


def test_the_mix_holds_what_the_plan_says(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = {r.doc_id: r.taken for r in mixing.mix_sources(spark, folder).collect()}
    mixed = mixing.mixed_documents(spark.read.parquet(f"{folder}/documents.parquet")).collect()
    held = Counter()
    for r in mixed:
        held[r.doc_id] += len((r.text or "").split())
    assert {i: n for i, n in plan.items() if n} == held


def test_tilted_sources_come_later(spark):
    docs = documents(spark, ["w w"] * 200, ["a", "b"] * 100)
    plan = mixing.plan_mix(docs, weights=(1.0, 1.0), tilts=(0.9, -0.9), share=1.0).collect()
    middle = {s: sum(u.position for r in plan if r.doc_id % 2 == s for u in r.uses) for s in (0, 1)}
    assert middle[0] > middle[1] + 10


def test_odd_and_empty_tables(spark):
    docs = odd(spark)
    assert mixing.plan_mix(docs).count() == docs.count()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.plan_mix(docs.limit(0)).count() == 0 == mixing.mixed_documents(docs.limit(0)).count()
    blank = documents(spark, [None, ""], ["a", None])
    assert [r.taken for r in mixing.plan_mix(blank).collect()] == [0, 0]
