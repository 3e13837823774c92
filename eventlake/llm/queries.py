"""The text operators applied to a folder of tables, with production settings.

Each function takes the session and a folder that holds ``documents``,
``pages``, ``embeddings`` and ``labels`` as Parquet tables, works on every row
of its table and returns one row per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import (
    common_lines,
    language_model,
    line_crf,
    mixing,
    quality_rules,
    sentencepiece_codec,
    simhash,
    substring_dedup,
    token_alignment,
    token_store,
    url_filter,
    vector_dedup,
    whitening,
)
from eventlake.plans.workspace import work_folder
from eventlake.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and component of each document: 3-word shingles, at most 2 different bits."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, max_bits=2)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones (windows of 50), and the SHA-256 of the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    cut = substring_dedup.remove_repeated_passages(docs, window=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    return quality_rules.judged(read_table(spark, sf_dir, "documents"), keep=["doc_id"])


def corpus_levels() -> list[mixing.Level]:
    """The mixture of the ``documents`` table: half crawled pages, half curated sources."""
    source, lang = F.col("source"), F.col("lang")
    domain = F.when(source == "src0", "crawl").when(source.isNotNull(), "curated")
    return [
        mixing.Level("domain", domain, {"crawl": 0.45, "curated": 0.5, "*": 0.05}),
        mixing.Level("lang", lang, {"en": 0.55, "de": 0.18, "fr": 0.17, "es": 0.1}),
        mixing.Level("source", source, {f"src{i}": 1.0 for i in range(20)}),
    ]


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents drawn for the target mixture, once per epoch."""
    return mixing.mixed(read_table(spark, sf_dir, "documents"), corpus_levels(), epochs=2, seed=42)


def sentencepiece_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document and the text decoded from them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return sentencepiece_codec.encoded(docs, drop_text=True, decoded="decoded")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-model and word-count scores of each document; a seventh of them is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.scored(read_table(spark, sf_dir, "documents"), held_out)


URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of each page address."""
    pages = read_table(spark, sf_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_filter.judged(pages, rules, url_filter.declared_links(pages))


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's place, length and checksum in the token files, as read back from them."""
    path = work_folder(spark, "tokens")
    token_store.write_tokens(read_table(spark, sf_dir, "documents"), path)
    return token_store.read_documents(spark, path)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of each document; a third of the labelled ones is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return line_crf.scored(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), held_out)


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of each vector: equal labels, cosine of at least 0.98."""
    return vector_dedup.near_duplicates(read_table(spark, sf_dir, "embeddings"), cosine=0.98)


def common_lines_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document shares with nine others or more, and the SHA-256 of the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    kept = common_lines.without_common_lines(docs, min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual its links are."""
    rows = token_alignment.aligned(read_table(spark, sf_dir, "documents"), keep=["doc_id"])
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    rows = rows.withColumn("groups_sha256", digest).drop("groups")
    return token_alignment.with_usual_links(rows).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight whitened components of each vector."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return whitening.whitened(vectors, "embedding", components=8).withColumn("deviation", F.col("deviation").try_cast("long"))
