"""From raw documents to token records ready for training.

Each stage works on what the one before it kept:

1. texts that a quality classifier rejects go;
2. of each group of near duplicates one document stays;
3. documents that hold passages of a benchmark go;
4. sources are mixed to target weights, some documents twice, some left out;
5. the texts are encoded and written as binary records.

``run`` stores each stage's result as Parquet in the shared folder and reads
it again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.llm import decontamination, mixing, near_dedup, quality, token_records
from stationflow.llm.common import stored
from stationflow.session import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text the classifier, learned from the labelled ones, accepts."""
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    return quality.drop_poor_texts(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mixed_documents(docs)


def write_token_records(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """What the written records hold: one row per record."""
    path = token_records.tokenizer_file("word_bpe_49k.json")
    return token_records.read_records(token_records.write_records(docs, path))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_sources),
    ("token records", write_token_records),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus_pipeline/" + name.replace(" ", "_"))
    return docs
