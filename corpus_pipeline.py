"""From raw documents to token ids, in five stages.

Each stage takes the session, the documents that the stage before it left and the
folder of tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm import quality_rules, queries, sentencepiece_codec, simhash, substring_dedup
from eventlake.llm.mixing import mixed
from eventlake.plans.workspace import work_folder
from eventlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules of their language and source."""
    return quality_rules.judged(docs).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Documents without an id come after all others, in the order of a hash of their
    text. Rows that repeat an id and its text count once.
    """
    key = F.struct(F.col("doc_id").isNull().alias("missing"), F.coalesce("doc_id", F.xxhash64("text")).alias("id"))
    keyed = docs.withColumn("_key", key)
    groups = simhash.near_duplicates(keyed, "_key", shingle=3, max_bits=2)
    later = groups.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("_first"))
    kept = keyed.join(later.where("_first").select(F.col("doc_id").alias("_key")).hint("rebalance"), "_key", "left_semi")
    order = Window.partitionBy("_key", "_text").orderBy("_text")
    once = kept.withColumn("_text", F.xxhash64("text")).withColumn("_copy", F.row_number().over(order)).where("_copy = 1")
    return once.select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages of 50 words or more that an earlier one holds; emptied ones go."""
    cut = substring_dedup.remove_repeated_passages(docs, window=50).where("n_removed < n_words or n_words = 0")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents drawn for the target mixture; one drawn twice appears twice."""
    return mixed(docs, queries.corpus_levels(), epochs=2, seed=42).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, with the columns that describe it."""
    return sentencepiece_codec.encoded(docs, drop_text=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    What a stage returns is written below the checkpoint folder and read again, so
    a lost executor never sends a later stage back to the start.
    """
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = work_folder(spark, f"corpus-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
