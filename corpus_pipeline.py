"""From a raw corpus to shuffled shards for training, one table after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from area_analytics.llm.decontamination import drop_contaminated
from area_analytics.llm.mixing import Mix
from area_analytics.llm.quality import drop_poor
from area_analytics.llm.sharding import shuffled
from area_analytics.llm.simhash import drop_near_duplicates
from area_analytics.sources.tables import table_path
from area_analytics.workspace import fresh_folder


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_poor(docs, spark.read.parquet(table_path(data_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target asks for; some come twice, some never."""
    return Mix(docs).rows(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle all documents and give each its shard and its place there."""
    return shuffled(docs, shards=8)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mix", mix_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written to the shared folder first."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
