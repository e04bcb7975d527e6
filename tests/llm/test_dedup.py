"""Exact and near duplicates against comparisons of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.llm import exact_dedup, near_dedup
from stationflow.llm.components import connected_components
from tests.compare import assert_same_rows, duck_connection
from tests.llm.rows import documents, odd


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_copies_equal_the_statement(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(exact_dedup.exact_copies(spark, data_dir), duck_connection(data_dir), exact_dedup.EXACT_COPIES_SQL)


def test_longest_original_then_smallest_id_stays(spark):
    docs = documents(spark, ["a b", "a  b", "ab", "a  b", None, " "])
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(docs, exact_dedup.build_index(docs)).collect()}
    assert found == {0: (1, 4, False), 1: (1, 4, True), 2: (1, 4, False), 3: (1, 4, False), 4: (5, 2, False), 5: (5, 2, True)}


def test_directory_splits_only_overfull_buckets(spark):
    # Fifty keys start with a zero bit, one with a one bit.
    keys = spark.createDataFrame([(k << 57,) for k in range(50)] + [(-1,)] * 9, "key long")
    depths = {r.bucket: r.depth for r in exact_dedup.bucket_directory(keys, bucket_keys=50, max_depth=7).collect()}
    assert depths == {0: 1, 1: 1}
    single = {r.depth for r in exact_dedup.bucket_directory(keys, bucket_keys=51, max_depth=7).collect()}
    assert single == {0}


def test_texts_with_colliding_keys_are_chained_apart(spark, monkeypatch):
    texts = ["a b", "ab", "c", "d", "c", None, "d  ", "e"]
    docs = documents(spark, texts)
    plain = sorted(exact_dedup.find_copies(docs, exact_dedup.build_index(docs)).collect())
    # All keys collide, or those of two texts in three.
    for key in (lambda body: F.lit(7).cast("long"), lambda body: F.length(body).cast("long")):
        monkeypatch.setattr(exact_dedup, "text_key", key)
        assert sorted(exact_dedup.find_copies(docs, exact_dedup.build_index(docs)).collect()) == plain


def test_entries_lie_in_their_bucket_and_ids_may_be_text(spark):
    docs = documents(spark, [f"text {k % 40}" for k in range(60)]).withColumn("doc_id", F.format_string("d%02d", "doc_id"))
    index = exact_dedup.build_index(docs, bucket_keys=10)
    folders = index.entries.select("depth", "bucket", F.regexp_extract("_metadata.file_path", r"depth=(\d+)/bucket=(\d+)/", 2).cast("long").alias("folder"), "key").collect()
    assert len(folders) == 40 and len({(r.depth, r.bucket) for r in folders}) >= 4
    assert all(r.folder == r.bucket == (r.key % 2**64) >> (64 - r.depth) for r in folders)
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.find_copies(docs, index).collect()}
    assert found == {f"d{k:02d}": (f"d{k % 40:02d}", 2 if k % 40 < 20 else 1) for k in range(60)}


@pytest.mark.parametrize("block_docs, connectors", [(2_000, 8), (3, 2), (2, 1)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block_docs, connectors):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(near_dedup, "CONNECTORS", connectors)
    random.seed(5)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", "one two", "ONE  two", "one two three"]
    for _ in range(12):
        base = random.choices(words, k=random.choice([6, 40, 200]))
        for _ in range(random.randint(1, 9)):
            copy = list(base)
            for _ in range(random.randint(0, 1 + len(base) // 40)):
                copy[random.randrange(len(copy))] = random.choice(words)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    found = near_dedup.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, component))
    }
    assert len(found) == len(texts)


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 4)
    base = [f"w{k}" for k in range(100)]
    texts = [" ".join(base[:k] + ["x"] + base[k + 1 :]) for k in range(0, 100, 5)]
    assert {r.component_id for r in near_dedup.near_duplicates(documents(spark, texts)).collect()} == {0}


def test_only_documents_left_apart_meet_their_whole_cluster(spark, monkeypatch):
    # One cluster of two groups: forty edits of one text, and three of another.
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 10)
    texts = [" ".join([f"w{i}" for i in range(300)] + [f"x{k}"]) for k in range(40)]
    texts += [" ".join([f"v{i}" for i in range(300)] + [f"x{k}"]) for k in range(3)]
    docs = documents(spark, texts).select("doc_id", "text")
    compared, plain = [], near_dedup._links_within
    monkeypatch.setattr(near_dedup, "_links_within", lambda texts, members: compared.append(members) or plain(texts, members))
    clusters = docs.selectExpr("doc_id", "0L as component", "300L as size")
    found = {r.node: r.component for r in near_dedup.confirmed_components(docs, clusters).collect()}
    assert found == {k: 0 if k < 40 else 40 for k in range(43)}
    places = [{r.doc_id: len(r.places) for r in members.collect()} for members in compared]
    # At first only the connectors go to all five blocks, then only the three left apart.
    assert sum(n == 5 for n in places[0].values()) <= near_dedup.CONNECTORS
    assert {k for k, n in places[1].items() if n > 1} == {40, 41, 42}


def test_sketches_fill_and_estimate_similarity():
    pool = near_dedup.mixed(np.arange(3000, dtype=np.uint64))
    a, b = pool[:2000], pool[500:2500]
    same = np.mean(near_dedup.sketch(a, 512) == near_dedup.sketch(b, 512))
    assert abs(same - 0.6) < 0.1
    for size in (1, 2, 7):
        assert (near_dedup.sketch(pool[:size], 120) != near_dedup._EMPTY).all()


def test_components_of_a_chain_and_a_ring(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(40, 41), (41, 42), (42, 40), (50, 50)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 31), 1), 40: 40, 41: 40, 42: 40}


def test_odd_and_empty_tables(spark):
    docs = odd(spark)
    assert exact_dedup.find_copies(docs, exact_dedup.build_index(docs)).count() == docs.count()
    assert near_dedup.near_duplicates(docs).count() == docs.count()
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == [-1, 0, 1, 2, 3, 4, 7]
    none = docs.limit(0)
    assert exact_dedup.find_copies(none, exact_dedup.build_index(none)).count() == 0
    assert near_dedup.drop_near_duplicates(none).count() == 0
