"""The corpus pipeline: stages that turn raw documents into a tokenized training set.

Each stage takes (spark, docs, folder) and returns a DataFrame; `run` writes every stage's result as
Parquet and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.byte_pair_codec import encode_text
from fleetstream.llm.decontamination import without_leaks
from fleetstream.llm.languages import document_languages
from fleetstream.llm.near_duplicates import near_duplicate_groups
from fleetstream.llm.secret_scan import without_secrets
from fleetstream.llm.tables import written


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a known language, and put the language found in `lang`.

    Null and empty texts say nothing, so their record decides. Where no record declares a language,
    all documents stay. Repeated rows are treated alike, and all other columns are kept.
    """
    name = max(docs.columns, key=len) + "_found"  # longer than any column's, so it clashes with none
    found = document_languages(docs, name).where(F.col(name)["accepted"])
    return found.select(*((F.coalesce(F.col(name)["language"], "lang") if c == "lang" else F.col(f"`{c}`")).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates: its first in the table.

    Rows are numbered in a written copy first, so null and repeated ids make no difference.
    """
    numbered = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-documents")
    groups = near_duplicate_groups(numbered.select(F.col("row").alias("doc_id"), "document.text"))
    kept = groups.where("kept").select(F.col("doc_id").alias("row"))
    return numbered.join(kept, "row", "left_semi").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table. Null and empty texts hold none."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by its kind in square brackets.

    No document is dropped, and a null text stays null.
    """
    return without_secrets(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token_ids, the byte-level BPE encoding of each text: an empty array for a null or empty one.

    A column of that name is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "token_ids"]
    return docs.select(*kept, encode_text(spark, "text").alias("token_ids"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
