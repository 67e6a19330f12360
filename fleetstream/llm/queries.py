"""Ready-made text queries: each takes (spark, folder), where the folder holds the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.llm.byte_pair_codec import document_token_digests
from fleetstream.llm.collocations import phrase_collocations
from fleetstream.llm.decontamination import contaminated_documents
from fleetstream.llm.languages import corpus_languages
from fleetstream.llm.license_scan import license_summary
from fleetstream.llm.near_duplicates import near_duplicate_groups
from fleetstream.llm.nearest import nearest_vectors
from fleetstream.llm.ngram_filter import held_out, score_texts
from fleetstream.llm.ranked_search import best_documents
from fleetstream.llm.secret_scan import secret_summary
from fleetstream.llm.token_counts import document_token_counts
from fleetstream.llm.toxicity import toxic_documents


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    return document_token_counts(table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    return document_token_digests(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, and the one of each group to keep."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document, as counts, a digest and positions."""
    return secret_summary(table(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document, as counts, positions and labels."""
    return license_summary(table(spark, folder, "documents"))


def toxic(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents that aren't held out."""
    return toxic_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of those that aren't held out."""
    return score_texts(table(spark, folder, "documents"), ~held_out("doc_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and web page, with its probability."""
    return corpus_languages(table(spark, folder, "documents"), table(spark, folder, "pages"))


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language."""
    return phrase_collocations(table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit every benchmark item best."""
    return best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
