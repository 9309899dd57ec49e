r"""Web archives (WARC): writing pages as records, and reading records in parallel.

Archives are read in pieces that end where "WARC/1." stands, wherever
tasks split the files. Each piece is a candidate: its header says where the
next record must start. Payloads may hold the same words, so candidates count
only if the chain of successors from the start of the file reaches them. The
chain is followed by pointer jumping, which doubles its steps every round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.llm.text import joinable, stored

MAGIC = "WARC/1.1\r\n"
# What the first lines of all versions start with.
_START = "WARC/1."
_PAGE = "urn:clicktrail:page:"
_BREAK = "\r\n\r\n"
_RANGE = 1 << 20


def base32_sha1(data: Column) -> Column:
    """SHA-1 in base 32, upper case: 40 hex digits as four groups of 8 letters."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), start, 10), 16, 32), 8, "0")
              for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per page to WARC files below the new folder ``path``.

    ``pages`` needs page_id, url and html; a null html is an empty payload, a
    null url leaves the field out, a page without page_id is a response with a
    random record id. Other records are named after the payload's digest and the
    page_id, so only rows that repeat both share a name. Of pages with equal
    payloads of at least ``min_revisit_bytes`` bytes, the one with the smallest
    page_id is a response and the others are revisits of it without the payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"))
    digests = pages.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", "digest")
    first = (digests.groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    revisits = joinable(digests.join(first, "digest").where("page_id <> first_id").distinct(), "revisits")
    again = F.col("first_id").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.octet_length("html"), F.lit(_BREAK))
    url = F.regexp_replace("url", "[\r\n]", "")
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <"),
        F.coalesce(F.concat(F.lit(_PAGE), "digest", F.lit(":"), "page_id"), F.concat(F.lit("urn:uuid:"), F.expr("uuid()"))), F.lit(">"),
        F.when(again, F.concat(
            F.lit(f"\r\nWARC-Refers-To: <{_PAGE}"), "digest", F.lit(":"), "first_id",
            F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                  "identical-payload-digest"))).otherwise(""),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), url), F.lit("")),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                      "'\r\nWARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(again, 0).otherwise(F.octet_length("html")),
        F.lit(_BREAK), http, F.when(again, "").otherwise(F.col("html")))
    (pages.join(revisits, ["page_id", "digest"], "left").select(record.alias("value"))
     .write.option("lineSep", _BREAK).text(path))


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records of the WARC 1.0 and 1.1 files below ``path``, whatever their payloads hold.

    Returns file, offset, header (the text of the named fields), record_type,
    record_id, refers_to, payload_bytes and payload_digest; of revisits the last
    two are those of the full payload, as the record states them, otherwise they
    are taken from the bytes read. With ``payloads``, also payload (binary, null
    for revisits). Bytes after a break in the chain are not returned.
    """
    pieces = stored(_located(_parsed(_scan(spark, path)).drop("value")), "pieces")
    whole = pieces.where("next is not null")
    records = whole.join(_reached(whole.select("file", "offset", "next")), ["file", "offset"])
    torn = records.where(F.col("next") > F.col("end"))
    records = records.where(F.col("next") <= F.col("end"))
    if payloads or not torn.isEmpty():
        wide = _located(_scan(spark, path))
        torn = _parsed(_joined(torn.select("file", "offset", "next"), wide))
        if payloads:
            wide = _parsed(wide.select("file", "offset", "value"))
            records = wide.join(records.select("file", "offset"), ["file", "offset"])
        columns = [c for c in records.columns if c in torn.columns]
        records = records.select(columns).unionByName(torn.select(columns))
    named = F.substring("header", len(MAGIC) - len(_START) + 1, 1 << 30).alias("header")
    return records.select("file", "offset", named, "record_type", "record_id", "refers_to",
                          "payload_bytes", "payload_digest", *["payload"] * payloads)


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """Pieces between the magic words, with the file block and order they lie in."""
    return (spark.read.option("lineSep", _START).text(path)
            .select("value", F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("number"))
            .withColumn("length", F.octet_length("value") + len(_START)))


def _located(pieces: DataFrame) -> DataFrame:
    """Add where a piece's magic words start and where the piece ends in the file.

    Every byte is in one piece, so lengths add up to offsets: over the blocks of
    a file first, then within each block.
    """
    blocks = pieces.groupBy("file", "block").agg(F.sum("length").alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("file", "block").orderBy("number")
    return (pieces.withColumn("_to", F.sum("length").over(within)).join(blocks, ["file", "block"])
            .withColumn("end", F.col("base") + F.col("_to") - len(_START))
            .withColumn("offset", F.col("end") - F.col("length"))
            .drop("_to", "base", "block", "number", "length")
            .withColumns({"next": F.col("offset") + F.col("record_bytes")}
                         if "record_bytes" in pieces.columns else {})
            .where("offset >= 0"))


def _field(header: Column, name: str) -> Column:
    found = F.regexp_extract(header, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(found != "", found)


def _parsed(pieces: DataFrame) -> DataFrame:
    """Read a record from ``value``, the bytes after the magic words; they begin with the minor version."""
    header = F.substring_index("value", _BREAK, 1)
    revisit = F.col("record_type") == "revisit"
    is_http = F.lower(F.coalesce(_field(F.col("header"), "Content-Type"), F.lit(""))).startswith(
        "application/http")
    return (pieces.withColumn("header", header)
            .withColumn("_length", _field(F.col("header"), "Content-Length").try_cast("long"))
            .withColumn("_start", F.octet_length("header") + len(_BREAK))
            .withColumn("record_bytes", F.lit(len(_START) + len(_BREAK)) + F.col("_start") + F.col("_length"))
            .withColumn("record_type", _field(F.col("header"), "WARC-Type"))
            .withColumn("record_id", _field(F.col("header"), "WARC-Record-ID"))
            .withColumn("refers_to", _field(F.col("header"), "WARC-Refers-To"))
            .withColumn("_block", F.expr("substring(cast(value as binary), _start + 1, cast(_length as int))"))
            .withColumn("_http", F.when(is_http, F.substring_index(F.col("_block").cast("string"), _BREAK, 1)))
            .withColumn("payload", F.when(~revisit, F.expr(
                "if(_http is null, _block, substring(_block, octet_length(_http) + 5))")))
            .withColumn("payload_bytes", F.when(revisit, _field(F.col("_http"), "Content-Length").try_cast("long"))
                        .otherwise(F.octet_length("payload")))
            .withColumn("payload_digest", F.when(revisit, F.regexp_replace(
                _field(F.col("header"), "WARC-Payload-Digest"), "(?i)^sha1:", ""))
                .otherwise(base32_sha1(F.col("payload"))))
            .drop("_length", "_start", "_block", "_http",
                  *["payload"] * ("offset" not in pieces.columns)))


def _reached(candidates: DataFrame) -> DataFrame:
    """(file, offset) of the candidates on the chain that starts at offset 0."""
    reached = candidates.where("offset = 0").select("file", "offset")
    jumps, count = candidates.where("next > offset"), -1
    while True:
        reached = stored(reached, "reached")
        before, count = count, reached.count()
        if count == before:
            return reached.join(candidates, ["file", "offset"], "left_semi")
        ahead = reached.join(jumps, ["file", "offset"]).select("file", F.col("next").alias("offset"))
        further = jumps.select("file", F.col("offset").alias("next"), F.col("next").alias("_next"))
        reached = reached.unionByName(ahead).distinct()
        jumps = stored(jumps.join(further, ["file", "next"]).select(
            "file", "offset", F.col("_next").alias("next")), "jumps")


def _joined(torn: DataFrame, pieces: DataFrame) -> DataFrame:
    """Put records together whose payloads hold the magic words.

    Records meet the pieces inside them by the ranges of the file they touch.
    """
    ranges = torn.withColumn("_range", F.explode(F.sequence(
        F.floor(F.col("offset") / _RANGE), F.floor(F.col("next") / _RANGE))))
    parts = pieces.select("file", F.col("offset").alias("_at"), "value",
                          F.floor(F.col("offset") / _RANGE).alias("_range"))
    return (ranges.join(parts, ["file", "_range"])
            .where("_at >= offset and _at < next").groupBy("file", "offset")
            .agg(F.sort_array(F.collect_list(F.struct("_at", "value"))).alias("_parts"))
            .select("file", "offset", F.array_join("_parts.value", _START).alias("value")))
