"""Jobs over a folder of tables, one for each operator; each covers every row and whole texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from area_analytics.llm.decontamination import contamination
from area_analytics.llm.mixing import Mix
from area_analytics.llm.periods import periodic_runs
from area_analytics.llm.personal import KINDS, personal_data
from area_analytics.llm.quality import quality
from area_analytics.llm.repeats import drop_repeated_bytes
from area_analytics.llm.search import search
from area_analytics.llm.sharding import shuffled
from area_analytics.llm.simhash import near_duplicates
from area_analytics.llm.substrings import drop_repeats
from area_analytics.llm.templates import drop_templates
from area_analytics.llm.toxicity import toxicity, train
from area_analytics.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def covered(spans: str) -> Column:
    """How much the spans of a column (start, end, start, end ...) cover."""
    signed = F.transform(spans, lambda edge, k: F.when(k % 2 == 1, edge).otherwise(-edge))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, edge: total + edge)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good, from its style and its source's record, and the verdict."""
    found = quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return found.withColumn("keep", F.col("score") >= 0.5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in ten-word windows of benchmark items, and of which."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), window=10)
    total = covered("spans")
    return found.select(
        "doc_id", "n_words", total.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (total > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's 64-bit fingerprint and its group of near duplicates (4 bits or fewer apart)."""
    found = near_duplicates(table(spark, data_dir, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5, 2, 1 in turn, takes of each document."""
    return Mix(table(spark, data_dir, "documents")).documents()


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in eight shards of a corpus shuffled as a whole."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffled(table(spark, data_dir, "documents"), shards=8).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a third of the documents is held out from training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    return toxicity(docs, train(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans"
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without runs of 20 words that an earlier document has."""
    return drop_repeats(table(spark, data_dir, "documents"), window=20).select(
        "doc_id", "n_words", covered("spans").alias("n_removed"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"),
    )


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 400-byte strings that stand anywhere else, too."""
    return drop_repeated_bytes(table(spark, data_dir, "documents"), length=400).select(
        "doc_id", "n_bytes", covered("spans").alias("n_removed"),
        (F.size("spans") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def boilerplate_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without lines whose template recurs in ten documents or more."""
    return drop_templates(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", F.size("dropped").cast("long").alias("n_dropped"), "kept"
    )


def run_summary(docs: DataFrame) -> DataFrame:
    """The number of runs of each text, its longest run, and digests of all runs and of the words left."""
    found = periodic_runs(docs, shortest=12).select("*", F.arrays_zip("starts", "lengths", "periods").alias("runs"))
    longest = F.array_max(F.transform(
        "runs", lambda run: F.struct(run["lengths"].alias("length"), (-run["starts"]).alias("start"), (-run["periods"]).alias("period"))
    ))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["starts"], run["lengths"], run["periods"]))
    return found.select("*", longest.alias("longest"), F.array_join(lines, "\n").alias("lines")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length"), (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat("lines", F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("collapsed_sha256"),
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), best=10)


def personal_data_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of each document: how many of each kind are written in full, and where all are."""
    spans = F.transform(
        F.arrays_zip("kinds", "starts", "ends", "in_full"),
        lambda s: F.struct(F.concat_ws(":", s["kinds"], s["starts"], s["ends"]).alias("span"), s["kinds"].alias("kind"), s["in_full"].alias("full")),
    )
    found = personal_data(table(spark, data_dir, "documents")).withColumn("all", spans).withColumn("full", F.filter("all", lambda s: s["full"]))
    return found.select(
        "doc_id",
        *((F.size("full") - F.size(F.array_remove("full.kind", kind))).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.array_join("full.span", ",").cast("binary"), 256).alias("base_sha256"), F.array_join("all.span", ",").alias("spans"),
    )
