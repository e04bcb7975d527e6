"""Few-split inputs are spread over every core; wide ones are left alone;
no row is lost or repeated either way."""

from pyspark.sql import functions as F

from stationflow.session import spread


def test_few_splits_are_spread_and_rows_kept(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000).coalesce(1)
    spread_out = spread(narrow)
    assert spread_out.rdd.getNumPartitions() == cores
    assert spread_out.agg(F.count("*"), F.sum("id")).first() == (1000, sum(range(1000)))


def test_wide_inputs_are_left_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(wide) is wide
