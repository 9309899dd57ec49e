"""Continuous ingestion of the action log: validate, load, quarantine.

New log files are picked up as they land in the source folder. Each
micro-batch is parsed with the same rules as the batch scan; accepted rows go
to the action table and rejected lines, with their reason, to the
quarantine. Both count one finished attempt per batch id, so a batch replayed
after a crash is not added twice, and the checkpoint records which files were
consumed, so a restart picks up where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.sources.action_log import parse_lines
from clicktrail.streaming.common import read_batches, write_batch

# Schema of the staged log rows: position, file and raw line text.
LINE_SCHEMA = "line_id bigint, file_name string, line string"


def log_line_stream(spark: SparkSession, source: str, files_per_batch: int = 4,
                    fmt: str = "parquet") -> DataFrame:
    """A stream of log rows (line_id, file_name, line) from files landing in ``source``."""
    return (spark.readStream.schema(LINE_SCHEMA).format(fmt)
            .option("maxFilesPerTrigger", files_per_batch).load(source))


def text_log_stream(spark: SparkSession, source: str, files_per_batch: int = 4) -> DataFrame:
    """A stream of raw text log files landing in ``source``: (value, file_name, _block)."""
    return (spark.readStream.format("text").option("maxFilesPerTrigger", files_per_batch)
            .load(source)
            .select("value", F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("_block")))


def _numbered(batch: DataFrame, batch_id: int) -> DataFrame:
    """Give raw text lines a line_id: the batch id in the high bits, the row's
    position within its split below, so ids are unique, repeat on replay (the
    checkpoint fixes which files a batch holds) and follow file order."""
    row = F.monotonically_increasing_id()
    return batch.select((F.lit(batch_id).cast("long") * F.lit(1 << 42) + row).alias("line_id"),
                        "file_name", F.col("value").alias("line"))


def start_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start ingesting a line stream into ``table`` and ``quarantine`` folders.

    ``lines`` is either staged log rows (line_id, file_name, line) or a raw
    text stream from ``text_log_stream``, whose lines are numbered per batch.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        if "value" in batch.columns:
            batch = _numbered(batch, batch_id)
        parsed = parse_lines(batch, keep=("line_id", "file_name", "line")).persist()
        write_batch(parsed.where("reason IS NULL").drop("reason", "line"), table, batch_id)
        write_batch(parsed.where("reason IS NOT NULL")
                    .select("line_id", "file_name", "line", "reason"), quarantine, batch_id)
        parsed.unpersist()

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def ingested_rows(spark: SparkSession, table: str) -> DataFrame:
    """The accepted rows loaded so far, without the batch column."""
    return read_batches(spark, table).drop("batch_id")


def quarantined_rows(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_batches(spark, quarantine).drop("batch_id")
