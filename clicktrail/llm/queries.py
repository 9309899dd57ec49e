"""The corpus jobs over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import scratch_path
from clicktrail.llm.contamination import find_contamination
from clicktrail.llm.language import fit_language_model, identify_language
from clicktrail.llm.mixing import mix_sources
from clicktrail.llm.nearest_vectors import nearest_vectors
from clicktrail.llm.page_samples import labelled_pages
from clicktrail.llm.page_text import extract_text, fit_page_model
from clicktrail.llm.personal_data import find_personal_data
from clicktrail.llm.quality import fit_quality_model, score_quality
from clicktrail.llm.repeated_passages import remove_repeated_passages
from clicktrail.llm.similar_documents import similar_documents
from clicktrail.llm.web_archive import read_archives, write_archives
from clicktrail.sources.tables import read_table


def _fold(folds: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of each document when sources are mixed 5 : 2 : 1."""
    return mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source")
                       ).select("doc_id", "source", "size", "source_size", "target", "taken")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages that repeat, and where these stood."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", F.size("removed").alias("n_removed"), "removed", "text")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a third of them is never trained on."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(_fold(3) != 1))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = find_contamination(read_table(spark, folder, "documents").select("doc_id", "text"),
                               read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a quarter of them is never trained on."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(_fold(4) != 2).select("doc_id", "quality")
    weights = fit_quality_model(docs.join(labels, "doc_id"))
    score = F.col("quality_score")
    return score_quality(docs, weights).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), score.alias("score"),
        (score >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    found = extract_text(pages, fit_page_model(labelled_pages()))
    return found.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives, as read back from them."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    page_id, refers_to = (F.regexp_extract(name, ":page:[A-Z2-7]+:([0-9-]+)>$", 1) for name in ("record_id", "refers_to"))
    return read_archives(spark, path).select(
        F.when(page_id != "", page_id).cast("long").alias("page_id"), "payload_bytes",
        "payload_digest", "record_type", F.when(refers_to != "", refers_to).cast("long").alias("refers_to"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Mail addresses, network addresses, card and phone numbers of each document, and other personal data."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    numbers = ("email", "ip", "card", "phone")

    def of(*kinds: str) -> Column:
        return F.filter("personal", lambda span: span["kind"].isin(*kinds))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in numbers],
        F.sha2(written(of(*numbers)).cast("binary"), 256).alias("base_sha256"),
        written(F.col("personal")).alias("spans"))
