"""Near duplicates: fast similarity sketches, banding and exact verification.

A document is the set of its distinct shingles of five words.  Its sketch has
a fixed number of coordinates.  In each round every shingle is hashed to one
coordinate with a value; a coordinate keeps the smallest value of the first
round that reached it.  A long document fills all coordinates in a round or
two; after as many rounds as there are coordinates, each further round aims
at one coordinate, so all are filled for certain.  Two sketches agree in a
coordinate with a probability equal to the sets' Jaccard similarity.

Documents that agree in all coordinates of some band are candidates.  Links
are then confirmed on the full sets, and linked documents form components.
Nothing here lists all pairs of a group:

* documents with equal sets are one node from the start;
* a band's bucket yields one candidate link per member, to its smallest;
* members of one candidate cluster are compared in blocks of bounded size,
  which return one link per document, not one per pair;
* a few members of a cluster join each of its blocks and so connect them.  Only
  documents that this leaves apart from the cluster's largest group are then
  compared with all the others, so no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.common import mixed, row_key, small_batches, stored, text_bytes, unused_name, word_hashes
from stationflow.llm.components import connected_components
from stationflow.session import read_table

SHINGLE_WORDS = 5
#: Per cent of the union that two sets must share to be linked.
SIMILARITY = 85
#: At the similarity above, 24 bands of 5 miss a pair once in a million.
BANDS, BAND_ROWS = 24, 5
#: Documents and shingles of one block of a candidate cluster.
BLOCK_DOCS, BLOCK_SHINGLES = 2_000, 2_000_000
#: Members of a candidate cluster that join each of its blocks.
CONNECTORS = 8

_EMPTY = np.uint64(2**64 - 1)


def shingle_set(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words; a shorter
    text is one run, a text without words none."""
    hashes = word_hashes(text)
    width = min(words, len(hashes))
    if not width:
        return hashes
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        runs = mixed(runs + hashes[k : k + len(runs)])
    return np.unique(runs)


def sketch(items: np.ndarray, size: int) -> np.ndarray:
    """The fast similarity sketch of a non-empty set of hashes.

    The round stands in a value's leading bits, so earlier rounds win.
    """
    filled = np.full(size, _EMPTY)
    for turn in range(2 * size):
        values = mixed(items + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        places = (values % np.uint64(size)).astype(np.int64) if turn < size else np.full(len(items), turn - size)
        np.minimum.at(filled, places, np.uint64(turn << 55) | (values >> np.uint64(9)))
        if (filled != _EMPTY).all():
            break
    return filled


def band_keys(filled: np.ndarray, bands: int, rows: int) -> np.ndarray:
    keys = np.arange(bands, dtype=np.uint64)
    for column in filled.reshape(bands, rows).T:
        keys = mixed(keys + column)
    return keys.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        for text in text_bytes(batch["text"]):
            items = shingle_set(text)
            sizes.append(len(items))
            digests.append(xxhash.xxh3_128_digest(items.tobytes()))
            bands.append(band_keys(sketch(items, BANDS * BAND_ROWS), BANDS, BAND_ROWS) if len(items) else [])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([shingle_set(text).tobytes() for text in text_bytes(batch["text"])], pa.binary())
        names = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), sets], [*names, "shingles"])


def linked_roots(sets: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """For each set the first set of its component, where sets are linked that
    share ``similarity`` per cent of their union or more.

    Walks the sets and counts, over an index from shingle to sets, what each
    shares with all the others at once.  It ends early when all are connected.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, items = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(items, kind="stable")
    holders, starts = owners[order], np.concatenate([[0], np.cumsum(np.bincount(items))])
    roots, at = np.arange(len(sets)), np.concatenate([[0], np.cumsum(sizes)])
    for i in range(len(sets)):
        if (roots == roots[i]).all():
            break
        own = items[at[i] : at[i + 1]]
        first, length = starts[own], starts[own + 1] - starts[own]
        spots = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
        shared = np.bincount(holders[spots], minlength=len(sets))
        near = (100 + similarity) * shared >= similarity * (sizes + sizes[i])
        met = np.unique(roots[near])
        if len(met) > 1:
            roots[np.isin(roots, met)] = met[0]
    return roots


def _links(table: pa.Table) -> pa.Table:
    table = table.sort_by("doc_id")
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    roots = linked_roots(sets)
    return pa.table({"a": table["doc_id"], "b": table["doc_id"].take(pa.array(roots))})


def _block_count() -> Column:
    return F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("size") / BLOCK_SHINGLES))


def _links_within(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) among the documents of a component that meet at some place.

    ``members`` gives each document's component and the ``places`` it goes to.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    # The clusters grow with the documents, so they are never held in memory whole.
    sets = texts.join(members.select("doc_id", "component", "places").hint("merge"), "doc_id").mapInArrow(
        _sets, f"doc_id {kind}, component {kind}, places array<long>, shingles binary"
    )
    met = sets.withColumn("place", F.explode("places")).drop("places")
    return met.groupBy("component", "place").applyInArrow(_links, f"a {kind}, b {kind}")


def _still_apart(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Documents of the clusters of several blocks that ``linked`` (node,
    component) leaves outside the largest group of their cluster."""
    groups = members.where("blocks > 1").join(linked.select(F.col("node").alias("doc_id"), F.col("component").alias("found")), "doc_id", "left")
    groups = groups.select("doc_id", "component", "size", F.coalesce("found", "doc_id").alias("found"))
    sizes = groups.groupBy("component", "found").agg(F.count("*").alias("docs"))
    largest = sizes.groupBy("component").agg(F.max_by("found", F.struct("docs", "found")).alias("largest"))
    return groups.join(largest, "component").where("found != largest").select("doc_id", "component", "size")


def _meet_all(members: DataFrame, apart: DataFrame) -> DataFrame:
    """Places at which each document of ``apart`` meets all of its cluster.

    The documents apart are cut into parts of a block's size, and each part
    meets each block at a place of its own.
    """
    parts = apart.groupBy("component").agg(_block_count().alias("parts"))
    part = apart.join(parts, "component").select("doc_id", F.pmod(F.xxhash64("doc_id", F.lit("part")), "parts").alias("part"))
    as_member = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: k * F.col("blocks") + F.col("block"))
    first = F.col("part") * F.col("blocks")
    as_apart = F.when(F.col("part").isNotNull(), F.sequence(first, first + F.col("blocks") - 1)).otherwise(F.array().cast("array<long>"))
    return members.join(parts, "component").join(part, "doc_id", "left").withColumn("places", F.array_union(as_member, as_apart))


def confirmed_components(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """(node, component) of the documents linked by their full sets.

    ``clusters`` (doc_id, component, size) says which documents may be linked.
    """
    connectors = F.array(*(F.min_by("doc_id", F.xxhash64("doc_id", F.lit(k))) for k in range(CONNECTORS)))
    members = clusters.join(
        clusters.groupBy("component").agg(_block_count().alias("blocks"), connectors.alias("connectors")), "component"
    ).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    places = F.when(F.array_contains("connectors", F.col("doc_id")), everywhere).otherwise(F.array("block"))
    members = stored(members.withColumn("places", places).drop("connectors"), "cluster_members")

    links = stored(_links_within(texts, members).where("a != b"), "confirmed_links")
    linked = connected_components(links)
    if members.where("blocks > 1").isEmpty():
        return linked
    apart = stored(_still_apart(members, linked), "still_apart")
    if apart.isEmpty():
        return linked
    return connected_components(links.unionByName(_links_within(texts, _meet_all(members, apart))))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id that links reach, the document's own
    included, and ``kept`` marks that document.  Case is ignored for A-Z.  A
    null, empty or blank text has no shingles and is linked with nothing.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    sketches = stored(
        texts.mapInArrow(_sketches, f"doc_id {kind}, n_shingles long, digest binary, bands array<long>"), "sketches"
    )
    nodes = sketches.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.min("n_shingles").alias("size"), F.min("bands").alias("bands")
    )
    nodes = stored(nodes, "sketch_nodes")

    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("most")).where("a < most")
    candidates = members.join(shared.select("band", "a"), "band").select("a", F.col("node").alias("b"))
    clusters = connected_components(candidates)

    placed = clusters.join(nodes.select("node", "size"), "node").select(F.col("node").alias("doc_id"), "component", "size")
    linked = confirmed_components(texts, stored(placed, "clusters"))

    groups = nodes.join(linked, "node", "left").select("digest", F.coalesce("component", "node").alias("of_set"))
    component = F.when(F.col("n_shingles") > 0, F.col("of_set")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the smallest id.

    Rows that repeat an id count once; a row without an id goes by its contents.
    """
    key, name = row_key(docs, id_col), unused_name(docs, "row_key")
    kept = near_duplicates(docs.select(key.alias("key"), text_col), "key", text_col).where("kept")
    return (
        docs.withColumn(name, key).join(kept.select(F.col("doc_id").alias(name)), name, "left_semi")
        .dropDuplicates([name]).select(*docs.columns)
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
