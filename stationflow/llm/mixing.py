"""Mixing sources to target weights along a time-varying curriculum.

Training time runs from 0 to 1.  Each source has a weight and a tilt: its
weight at time t is ``weight * (1 + tilt * (2t - 1))``, so a positive tilt
brings more of the source towards the end, and the integral over all of
training is the weight itself.  A source's documents lie end to end in a
fixed shuffled order, pass after pass.  A document's position is the time at
which the source's cumulative demand for words reaches it, found by
inverting the integrated schedule.  Sorting by position gives the order in
which to train.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationflow.llm.common import row_key, stored, unused_name
from stationflow.session import read_table

WEIGHTS = (5.0, 2.0, 1.0)
TILTS = (0.5, 0.0, -0.5)
#: Words the mix takes, as a share of all words, and the most passes over a source.
SHARE = 1.5
MAX_PASSES = 2
#: Documents of one source whose running total one task computes.
CELL_DOCS = 50_000


def source_targets(sizes: DataFrame, weights=WEIGHTS, tilts=TILTS, share=SHARE, max_passes=MAX_PASSES) -> DataFrame:
    """One row per source: source_size, target and tilt.

    Sources sorted by code point, null last, take the weights and tilts in
    turn.  A target stops at ``max_passes`` times its source's size, and the
    excess goes to the others by weight.  That is ``min(cap, level * weight)``
    for one common level, found by ordering sources by cap over weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("turn") + 1).cast("int"))
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("turn", turn)
        .withColumns({"weight": pick(weights), "tilt": pick(tilts), "cap": F.col("source_size") * F.lit(float(max_passes))})
    )
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        sources.withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target", "tilt")
    )


def plan_mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights=WEIGHTS, tilts=TILTS, share=SHARE, max_passes=MAX_PASSES, cell_docs: int = CELL_DOCS,
) -> DataFrame:
    """One row per document, sorted by the position of its first use.

    Columns: doc_id, size (words; null text: 0), source_size, target, taken
    (words the mix takes, repeats counted), uses (array of pass and position;
    empty if the mix leaves the document out).  Documents are taken whole: where a
    source's target ends inside one, it is taken if at least half of it lies before
    that end.  The same rows give the same mix on every run.
    """
    sizes = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        ),
        "mix_sizes",
    )
    cells = max(1, math.ceil(sizes.count() / cell_docs))
    targets = source_targets(sizes, weights, tilts, share, max_passes)
    shuffled = sizes.withColumn("order", F.xxhash64("doc_id")).withColumn("cell", F.pmod("order", F.lit(cells)))
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        shuffled.groupBy("source", "cell").agg(F.sum("size").alias("words"))
        .select(F.col("source").alias("of"), F.col("cell").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
        .join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    )
    within = Window.partitionBy("source", "cell").orderBy("order", "doc_id", "size")
    placed = (
        shuffled.withColumn("ahead", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("at")))
        .withColumn("ahead", F.col("start") + F.col("ahead"))
    )

    def use(k):
        begins = k * F.col("source_size") + F.col("ahead")
        taken = (F.col("size") > 0) & (begins + F.col("size") / 2 <= F.col("target"))
        steady, demand = 1 - F.col("tilt"), begins / F.col("target")
        position = 2 * demand / (steady + F.sqrt(steady * steady + 4 * F.col("tilt") * demand))
        return F.when(taken, F.struct(k.alias("pass"), position.alias("position")))

    passes = F.sequence(F.lit(0), F.lit(math.ceil(max_passes) - 1))
    uses = F.filter(F.transform(passes, use), lambda x: x.isNotNull())
    taken = F.size("uses") * F.col("size")
    return (
        placed.withColumn("uses", uses)
        .select("doc_id", "size", "source_size", "target", taken.alias("taken"), "uses")
        .orderBy(F.get("uses", F.lit(0))["position"].asc_nulls_last(), "doc_id")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings) -> DataFrame:
    """``docs`` as the mix takes them, in training order: a row for each use of
    a document, none for those left out.  ``settings`` are those of ``plan_mix``.

    Rows that repeat an id count once; a row without an id goes by its contents.
    """
    key, use = unused_name(docs, "row_key"), unused_name(docs, "use_of_row")
    keyed = docs.withColumn(key, row_key(docs, id_col)).dropDuplicates([key])
    uses = plan_mix(keyed, key, text_col, source_col, **settings).select(F.col("doc_id").alias(key), F.explode("uses").alias(use))
    return keyed.join(uses, key).orderBy(F.col(use)["position"], key).select(*docs.columns)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a weighted mix of all sources takes, and when."""
    return plan_mix(read_table(spark, data_dir, "documents"))
