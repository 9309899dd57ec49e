"""Preparation of a training corpus from a folder's documents, in five stages.

Each stage reads what the one before wrote and works on all of it. The first one
numbers the rows in the order of doc_id, which may repeat or be null; later ones
tell rows apart by that number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import scratch_path
from clicktrail.llm.contamination import find_contamination
from clicktrail.llm.language import fit_language_model, identify_language
from clicktrail.llm.mixing import mix_sources
from clicktrail.llm.repeated_passages import remove_repeated_passages
from clicktrail.llm.similar_documents import similar_documents
from clicktrail.llm.text import joinable
from clicktrail.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``lang`` names, with row_id."""
    at = F.monotonically_increasing_id()
    ordered = docs.withColumn("row_id", at).repartitionByRange("doc_id", "row_id").sortWithinPartitions("doc_id", "row_id")
    numbered = ordered.withColumn("row_id", at)
    return identify_language(numbered, fit_language_model(docs)).where("lang_accepted").select(numbered.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = similar_documents(docs.select(F.col("row_id").alias("doc_id"), "text"))
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row_id"))
    return docs.join(joinable(copies, "copies"), "row_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stood before; those with nothing left go."""
    by_row = docs.withColumnsRenamed({"doc_id": "_doc_id", "row_id": "doc_id"})
    found = remove_repeated_passages(by_row).withColumnsRenamed({"doc_id": "row_id", "_doc_id": "doc_id"})
    emptied = (F.size("removed") > 0) & (F.trim("text") == "")
    return found.where(~F.coalesce(emptied, F.lit(False))).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark items."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where("not contaminated").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, with the words to take of each."""
    return mix_sources(docs).where("taken > 0 or size = 0").drop("row_id")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("contamination", without_benchmarks),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
