"""How text filters share the work, whatever the order in which they run.

A filter's removals depend on the filters before it.  The audit counts, for
every set of filters, the documents that fail at least one of them.  What a
filter removes at some step is the difference of two such counts, so no order
has to be run.  Each filter's fair share of all removals is its Shapley value,
found as the exact solution of a constrained least squares problem.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationflow.session import read_table

COUNTS = ("documents", "good", "toxic")
STEP_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails each filter: A too short, B too repetitive, C too many
    capitals, D markup or code signs."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(
    docs: DataFrame, labels: DataFrame, filters=text_filters, copies: str = "E",
    id_col: str = "doc_id", text_col: str = "text", part_col: str = "source",
) -> DataFrame:
    """Documents by part and by the set of filters that they fail.

    Columns: part (null: empty), fails (a bit per filter, the first one lowest)
    and, as ``COUNTS`` names them, all documents, good ones and toxic ones.
    ``filters`` gives the failure conditions of a text.  The filter ``copies``
    comes last: a text fails it if a row with a smaller id holds the same text.

    Copies share their text and so its other failures.  Rows are therefore
    counted per text and label first, and each text's first row is then set
    apart, which keeps a text with any number of copies small.  Of rows with the
    same smallest id, one counts as the first; rows without an id come last.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("is_good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("is_toxic"),
    )
    fails = F.lit(0)
    for bit, condition in enumerate(filters(F.col("whole")).values()):
        fails = fails + F.when(condition, 1 << bit).otherwise(0)
    rows = (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("whole"))
        .select("id", "part", fails.alias("fails"), F.unhex(F.sha2("whole", 256)).alias("content"))
        .join(marks, F.col("id") == F.col("labelled"), "left")
    )
    kinds = ["part", "fails", F.coalesce("is_good", F.lit(False)).alias("good"), F.coalesce("is_toxic", F.lit(False)).alias("toxic")]
    groups = rows.groupBy("content", *kinds).agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    own = Window.partitionBy("content").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")
    copy_bit = 1 << len(filters(F.col("whole")))
    split = groups.withColumn("firsts", F.when(F.row_number().over(own) == 1, 1).otherwise(0)).select(
        "part", "good", "toxic",
        F.explode(F.array(
            F.struct(F.col("fails").alias("fails"), F.col("firsts").cast("long").alias("n")),
            F.struct((F.col("fails") + copy_bit).alias("fails"), (F.col("n") - F.col("firsts")).alias("n")),
        )).alias("x"),
    )
    return split.groupBy("part", F.col("x.fails").alias("fails")).agg(
        F.sum("x.n").alias("documents"),
        F.sum(F.when(F.col("good"), F.col("x.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("x.n")).otherwise(0)).alias("toxic"),
    )


@cache
def share_weights(n: int) -> tuple[tuple[Fraction, ...], ...]:
    """By filter and coalition: what the coalition's removals add to the filter's
    Shapley value.

    The values minimise the squared error of "a coalition removes the sum of its
    members' shares", weighted by the Shapley kernel, while all shares add up to
    what all filters remove.  The normal equations with that constraint are solved
    by elimination in fractions, once for every coalition's unit vector.
    """
    everything = (1 << n) - 1
    kernel = {s: Fraction(n - 1, comb(n, k) * k * (n - k)) for s in range(1, everything) for k in [s.bit_count()]}
    left = [[sum((w for s, w in kernel.items() if s >> i & s >> j & 1), Fraction(0)) for j in range(n)] + [Fraction(1)] for i in range(n)]
    left.append([Fraction(1)] * n + [Fraction(0)])
    right = [[kernel.get(s, Fraction(0)) if s >> i & 1 else Fraction(0) for s in range(everything + 1)] for i in range(n)]
    right.append([Fraction(int(s == everything)) for s in range(everything + 1)])
    table = [a + b for a, b in zip(left, right)]
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if table[r][i])
        table[i], table[pivot] = table[pivot], table[i]
        table[i] = [x / table[i][i] for x in table[i]]
        for r in range(n + 1):
            if r != i and table[r][i]:
                factor = table[r][i]
                table[r] = [x - factor * y for x, y in zip(table[r], table[i])]
    return tuple(tuple(row[n + 1 :]) for row in table[:n])


def part_report(names: str, failing: np.ndarray) -> list[tuple]:
    """All orders' steps for one part, from its counts by failure set (a row per
    set, a column per entry of ``COUNTS``)."""
    n, everything = len(names), (1 << len(names)) - 1
    total = failing.sum(axis=0)
    passing = [failing[[f for f in range(everything + 1) if not f & s]].sum(axis=0) for s in range(everything + 1)]
    removed = np.array([total - p for p in passing])
    shares = [factorial(n) * sum(w * int(v) for w, v in zip(row, removed[:, 0])) for row in share_weights(n)]
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            gone = removed[after] - removed[before]
            alone = removed[everything, 0] - removed[everything & ~(1 << i), 0]
            rows.append((
                "".join(names[j] for j in order), step, total[0] - removed[after, 0], gone[0],
                removed[1 << i, 0] - gone[0], alone, gone[1], gone[2], int(shares[i]),
            ))
            before = after
    return rows


def audit_orders(counts: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step.

    Columns: part, filter_order, step, and for the filter at that step kept,
    removed, redundant (failing it but removed earlier), unique_fails (failing
    no other), good_lost, toxic_lost and shapley (its removals added up over all
    orders).  ``counts`` is what ``failure_counts`` gives; ``names`` has one
    letter per filter.  No documents give no rows.
    """
    width = 1 << len(names)
    cell = lambda f, c: F.sum(F.when(F.col("fails") == f, F.col(c)).otherwise(0))
    parts = counts.groupBy("part").agg(F.array(*(cell(f, c) for f in range(width) for c in COUNTS)).alias("counts"))

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, held in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                rows = part_report(names, np.array(held, np.int64).reshape(width, len(COUNTS)))
                columns = [[part] * len(rows), *zip(*rows)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out)], schema=out)

    whole = pa.int64()
    out = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32())] + [
        (c, whole) for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    ])
    return parts.mapInArrow(reported, STEP_SCHEMA)


def source_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five text filters would share the removals in each source, in every order."""
    counts = failure_counts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return audit_orders(counts, "ABCDE")
