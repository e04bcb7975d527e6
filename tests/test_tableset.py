"""Tables in a set change together or not at all; files are listed unread."""

import os

import pytest
from pyspark.sql import functions as F

from stationflow.sources.listing import list_files, read_texts
from stationflow.sources.tableset import TableSet

SCHEMA = "id long, day string"


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, SCHEMA)


def held(tables, name="t"):
    return sorted(tuple(r) for r in tables.read(name, SCHEMA).collect())


def test_parts_are_replaced_and_others_keep_their_files(spark, scratch_dir):
    tables = TableSet(spark, scratch_dir)
    assert tables.mark == -1 and "t" not in tables and held(tables) == []
    tables.stage(rows(spark, (1, "a"), (2, "b"), (3, "c")), "t", F.col("day"), ["a", "b", "c"])
    tables.commit(mark=4)
    before = {r[0] for r in tables.read("t", SCHEMA, ["a"]).select("_metadata.file_path").collect()}
    again = TableSet(spark, scratch_dir)
    assert again.mark == 4
    again.stage(rows(spark, (5, "b")), "t", F.col("day"), ["b", "c"])
    assert held(TableSet(spark, scratch_dir)) == [(1, "a"), (2, "b"), (3, "c")]
    assert held(again) == [(1, "a"), (5, "b")]
    again.commit()
    latest = TableSet(spark, scratch_dir)
    assert held(latest) == [(1, "a"), (5, "b")]
    assert {r[0] for r in latest.read("t", SCHEMA, ["a"]).select("_metadata.file_path").collect()} == before
    assert len(latest.outdated()) == 2


def test_a_write_that_fails_halfway_leaves_the_old_table(spark, scratch_dir):
    tables = TableSet(spark, scratch_dir)
    tables.stage(rows(spark, (1, "a")), "t")
    tables.commit()
    tables.publish("t", "whole_or_nothing")
    broken = spark.range(0, 1000, 1, 4).select("id", F.when(F.col("id") == 999, F.raise_error(F.lit("stop"))).otherwise("x").alias("day"))
    with pytest.raises(Exception, match="stop"):
        TableSet(spark, scratch_dir).stage(broken, "t")
    assert held(TableSet(spark, scratch_dir)) == [(1, "a")]
    assert spark.table("whole_or_nothing").count() == 1


def test_names_in_the_catalog_follow_commits(spark, scratch_dir):
    tables = TableSet(spark, scratch_dir)
    tables.stage(rows(spark), "t", F.col("day"), [])
    tables.commit()
    tables.publish("t", "by_name", SCHEMA)
    assert spark.table("by_name").count() == 0
    tables.stage(rows(spark, (1, "a"), (2, "b")), "t", F.col("day"), ["a", "b"])
    tables.commit()
    tables.stage(rows(spark, (3, "b")), "t", F.col("day"), ["b"])
    tables.commit()
    tables.publish("t", "by_name", SCHEMA)
    assert sorted(map(tuple, spark.table("by_name").collect())) == [(1, "a"), (3, "b")]


def test_listing_sees_empty_files_and_reading_takes_only_what_is_listed(spark, scratch_dir):
    texts = {"top.txt": "1", "zone-1/a.txt": "é\n", "zone-1/deep/b.txt": "", "zone-2/c.csv": "x", "zone-2/_d.txt": "x", "_gone/e.txt": "x"}
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/{name}", "w") as out:
            out.write(text)
    found = list_files(spark, scratch_dir, "*.txt")
    assert {r.source_file: r["size"] for r in found.collect()} == {"top.txt": 1, "zone-1/a.txt": 3, "zone-1/deep/b.txt": 0}
    os.remove(f"{scratch_dir}/top.txt")
    read = read_texts(found.where("source_file != 'top.txt'"), scratch_dir)
    assert {r.source_file: r.body for r in read.collect()} == {"zone-1/a.txt": "é\n", "zone-1/deep/b.txt": ""}
    assert list_files(spark, f"{scratch_dir}/absent").count() == 0


def test_many_files_are_read_by_many_tasks(spark, scratch_dir):
    for n in range(40):
        with open(f"{scratch_dir}/{n}.txt", "w") as out:
            out.write("x")
    read = read_texts(list_files(spark, scratch_dir), scratch_dir)
    assert read.count() == 40
    tasks = {r[0] for r in read.select(F.spark_partition_id()).collect()}
    assert len(tasks) > spark.sparkContext.defaultParallelism / 2
