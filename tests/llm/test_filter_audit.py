"""The audit of filter orders against running the filters in every order."""

import re
from collections import Counter
from fractions import Fraction
from itertools import permutations

from stationflow.llm import filter_audit
from tests.llm.rows import documents, odd


def plain(docs, labels):
    """Rows (id, text, source) through the five filters, order by order."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))

    def fails(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < i,
        }

    parts = {}
    for i, text, source in docs:
        parts.setdefault(source or "", []).append((fails(i, text or ""), *labels.get(i, (False, False))))
    rows = Counter()
    for part, held in parts.items():
        found, shares = [], Counter()
        for order in permutations("ABCDE"):
            left = held
            for step, f in enumerate(order, 1):
                gone = [x for x in left if x[0][f]]
                left = [x for x in left if not x[0][f]]
                shares[f] += len(gone)
                found.append((
                    part, "".join(order), step, len(left), len(gone), sum(x[0][f] for x in held) - len(gone),
                    sum(x[0][f] and sum(x[0].values()) == 1 for x in held), sum(x[1] for x in gone), sum(x[2] for x in gone), f,
                ))
        rows.update((*row[:-1], shares[row[-1]]) for row in found)
    return rows


def marks(rows):
    return {r.doc_id: (r.quality == 1, r.toxic == 1) for r in rows}


def test_source_audit_equals_running_every_order(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = marks(spark.read.parquet(f"{folder}/labels.parquet").collect())
    assert Counter(map(tuple, filter_audit.source_filter_audit(spark, folder).collect())) == plain(docs, labels)


def test_odd_rows_labels_and_empty_tables(spark):
    docs = odd(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    labels = spark.createDataFrame([(0, 1, None), (0, 0, 1), (4, 1, 0), (None, 1, 1), (6, None, None)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.failure_counts(docs, labels), "ABCDE")
    want = plain([tuple(r) for r in docs.select("doc_id", "text", "source").collect()], {0: (True, True), 4: (True, False)})
    assert Counter(map(tuple, got.collect())) == want
    assert filter_audit.audit_orders(filter_audit.failure_counts(docs.limit(0), labels), "ABCDE").count() == 0


def test_rows_without_or_with_repeated_ids_count_once_each(spark):
    same = documents(spark, ["same"] * 2)
    docs = same.unionByName(same).unionByName(same.selectExpr("cast(null as long) doc_id", *same.columns[1:]))
    counts = filter_audit.failure_counts(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect()
    assert {(r.fails >> 4, r.documents) for r in counts if r.documents} == {(0, 1), (1, 5)}


def test_shares_of_two_and_three_filters():
    # Alone they remove 3 and 5, together 6: each gets half of what it adds either way.
    first, second = filter_audit.share_weights(2)
    removed = [0, 3, 5, 6]
    assert sum(w * v for w, v in zip(first, removed)) == 2 and sum(w * v for w, v in zip(second, removed)) == 4
    for i, row in enumerate(filter_audit.share_weights(3)):
        assert row[0b111] == Fraction(1, 3) and row[1 << i] == Fraction(1, 3)
