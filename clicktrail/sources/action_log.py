"""The tab-separated action log: parsing, validation, quarantine and writing.

A line holds 13 fields separated by tabs, without header or quoting; the four
letters ``null`` or an empty field mean a missing value. A line is accepted
when its session id, page id and action time are all present, so blank lines,
headers, short lines and unreadable times are rejected with the first reason
that applies. Fields past the 13th are ignored; absent fields are NULL.

Parsing runs as one projection with built-in expressions (split, regular
expressions, casts), inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from clicktrail.functions.numbers import parse_bigint

# The 13 log fields in file order, with their types.
LOG_SCHEMA = StructType([
    StructField("date", DateType()),
    StructField("user_id", LongType()),
    StructField("session_id", StringType()),
    StructField("page_id", StringType()),
    StructField("action_time", TimestampNTZType()),
    StructField("search_keyword", StringType()),
    StructField("click_category_id", StringType()),
    StructField("click_product_id", LongType()),
    StructField("order_category_ids", StringType()),
    StructField("order_product_ids", StringType()),
    StructField("pay_category_ids", StringType()),
    StructField("pay_product_ids", StringType()),
    StructField("city_id", LongType()),
])
LOG_FIELDS = [f.name for f in LOG_SCHEMA.fields]

# Reject reasons, in the order they are tested.
REASONS = ["blank", "too_few_fields", "no_session", "no_page", "bad_time"]

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _typed(text: Column, field: StructField) -> Column:
    t = field.dataType
    if isinstance(t, LongType):
        return parse_bigint(text)
    if isinstance(t, DateType):
        return F.when(text.rlike(_DATE), text.try_cast("date"))
    if isinstance(t, TimestampNTZType):
        return F.when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))
    return text


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "file_name"),
                line: str = "line") -> DataFrame:
    """Every line with its 13 typed fields and ``reason`` (NULL when accepted).

    Three projections: split each line once, pick and null the raw fields,
    then type them. Keeping the split in its own column stops it from being
    recomputed for every field.
    """
    body = F.regexp_replace(F.col(line), r"\r\z", "")
    split = lines.select(*keep, body.alias("_body"))
    split = split.select(*keep, "_body", F.split("_body", "\t", -1).alias("_parts"))
    split = split.select(*keep, "_body", F.size("_parts").alias("_n"),
                         *[F.get("_parts", i).alias(f"_raw{i}") for i in range(len(LOG_FIELDS))])
    texts = split.select(
        *keep, "_body", "_n",
        *[F.when(~F.col(f"_raw{i}").isin("", "null"), F.col(f"_raw{i}")).alias(f"_t{i}")
          for i in range(len(LOG_FIELDS))])
    typed = texts.select(
        *keep, "_body", "_n",
        *[_typed(F.col(f"_t{i}"), f).alias(f.name) for i, f in enumerate(LOG_SCHEMA.fields)])
    reason = (F.when(F.col("_body") == "", F.lit("blank"))
              .when(F.col("_n") < 5, F.lit("too_few_fields"))
              .when(F.col("session_id").isNull(), F.lit("no_session"))
              .when(F.col("page_id").isNull(), F.lit("no_page"))
              .when(F.col("action_time").isNull(), F.lit("bad_time")))
    return typed.select(*keep, *LOG_FIELDS, reason.alias("reason"))


def _rows_where(parsed: DataFrame, accepted: bool, fail: bool = False) -> DataFrame:
    """Accepted (or rejected) parsed rows.

    Written as a generator over a one-element array instead of a filter: a
    filter would be pushed below the parsing projections and repeat the
    split for every field it tests, while a generator's condition stays on
    top of the parsed columns.
    """
    cols = parsed.columns
    row = F.array(F.struct(*cols))
    if fail:
        def test(r):
            return F.when(r["reason"].isNotNull(), F.raise_error(
                F.concat(F.lit("rejected log line: "), r["reason"]))).isNull()
    elif accepted:
        def test(r):
            return r["reason"].isNull()
    else:
        def test(r):
            return r["reason"].isNotNull()
    keep = F.filter(row, test)
    return parsed.select(F.inline(keep)).select(*cols)


def scan_action_log(lines: DataFrame, on_bad: str = "drop",
                    keep: tuple[str, ...] = ("line_id", "file_name")) -> DataFrame:
    """Accepted lines as typed rows, with ``keep`` columns (input position) first.

    on_bad: ``drop`` removes rejected lines, ``fail`` makes the job fail at
    the first rejected line, ``keep`` returns them too with their ``reason``.
    """
    parsed = parse_lines(lines, keep)
    if on_bad == "keep":
        return parsed
    if on_bad == "fail":
        return _rows_where(parsed, accepted=True, fail=True).drop("reason")
    if on_bad != "drop":
        raise ValueError(f"on_bad must be drop, fail or keep, not {on_bad!r}")
    return _rows_where(parsed, accepted=True).drop("reason")


def reject_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines unchanged, with the first reason: the quarantine rows."""
    parsed = parse_lines(lines, keep=("line_id", "file_name", "line"))
    return (_rows_where(parsed, accepted=False)
            .select("line_id", "file_name", "line", "reason"))


def bad_line_summary(lines: DataFrame) -> DataFrame:
    """Lines per file and outcome (accepted or a reject reason)."""
    parsed = parse_lines(lines, keep=("file_name",))
    outcome = F.coalesce("reason", F.lit("accepted"))
    return (parsed.groupBy("file_name", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("lines")))


def write_quarantine(rejects: DataFrame, path: str, mode: str = "append") -> None:
    """Store rejected lines with reasons as Parquet for later inspection."""
    rejects.write.mode(mode).parquet(path)


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read log text files as (line_id, file_name, line, line_pos).

    ``line_pos`` is a sortable input position: file, split start and the
    line's number within the split, which follows file order. ``line_id`` is
    unique but only ordered within a split.
    """
    raw = spark.read.text(path).select(
        "value", F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"))
    rid = F.monotonically_increasing_id()
    return raw.select(rid.alias("line_id"), "file_name", F.col("value").alias("line"),
                      F.struct("file_name", "_block", rid.alias("_row")).alias("line_pos"))


def format_lines(actions: DataFrame) -> DataFrame:
    """Rows as log lines: 13 tab-joined fields, NULL as the letters null."""
    def text(name: str) -> Column:
        c = F.col(name)
        if name == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        elif name == "action_time":
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        else:
            c = c.cast("string")
        return F.coalesce(c, F.lit("null"))
    return actions.select(F.concat_ws("\t", *[text(n) for n in LOG_FIELDS]).alias("line"))


def write_action_log(actions: DataFrame, path: str, mode: str = "errorifexists",
                     compression: str | None = None) -> None:
    """Write rows as a folder of tab-separated text part files.

    The text is built with built-in expressions and written by the text sink,
    so nothing is quoted. By default an existing folder is an error; pass
    ``mode="overwrite"`` to replace earlier output, which deletes what the
    folder held, so only do that for folders the caller owns.
    """
    writer = format_lines(actions).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
