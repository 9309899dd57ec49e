"""Streams give the batch answer, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
import time

import pytest
from clicktrail.sources.action_log import scan_action_log
from clicktrail.streaming import ingest


def _stage(spark, frames, folder, start):
    for i, df in enumerate(frames, start=start):
        df.coalesce(1).write.parquet(os.path.join(folder, f"{i:04d}"))
        time.sleep(0.01)


def test_ingest_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="clicktrail-ingest-")
    source = os.path.join(root, "source")
    tab = "\t"
    good = tab.join(["2024-01-01", "1", "s", "3", "2024-01-01 09:00:00"])
    files = [[(0, "a.log", good), (1, "a.log", "")],
             [(2, "b.log", good), (3, "b.log", "x\ty")],
             [(4, "a.retry.log", good), (5, "a.retry.log", "")]]
    frames = [spark.createDataFrame(f, ingest.LINE_SCHEMA) for f in files]

    def run():
        ingest.start_ingest(ingest.log_line_stream(spark, f"{source}/*", 1),
                            f"{root}/table", f"{root}/quarantine", f"{root}/ckpt").awaitTermination()
    _stage(spark, frames[:2], source, 0)
    run()
    run()  # a restart with nothing new adds nothing
    _stage(spark, frames[2:], source, 2)
    run()
    loaded = ingest.ingested_rows(spark, f"{root}/table")
    assert sorted(r.line_id for r in loaded.collect()) == [0, 2, 4]
    assert sorted(r.line_id for r in ingest.quarantined_rows(spark, f"{root}/quarantine")
                  .collect()) == [1, 3, 5]
    whole = scan_action_log(frames[0].unionByName(frames[1]).unionByName(frames[2]))
    assert whole.count() == loaded.count()


def _visit_rows(visits):
    """Action rows of (seq, session, page, minutes after midnight)."""
    def row(seq, session, page, minute):
        t = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)
        return (seq, t.date(), 1, session, page, t, None, "click", None, None, None, None, None, None)
    return [row(*v) for v in visits]


def test_raw_text_files_are_ingested_once(spark):
    root = tempfile.mkdtemp(prefix="clicktrail-text-")
    source = os.path.join(root, "landing")
    os.makedirs(source)
    tab = "\t"
    good = tab.join(["2024-01-01", "1", "s", "3", "2024-01-01 09:00:00"])

    def land(name, lines):
        with open(os.path.join(source, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")

    def run():
        ingest.start_ingest(ingest.text_log_stream(spark, source, 1), f"{root}/table",
                            f"{root}/quarantine", f"{root}/ckpt").awaitTermination()
    # Log lines made up for this test, one bad line per file.
    land("day1.log", [good, "", good])
    run()
    land("day2.log", [good, "x\ty"])
    run()
    run()
    loaded = ingest.ingested_rows(spark, f"{root}/table")
    assert loaded.count() == 3
    assert loaded.select("line_id").distinct().count() == 3
    assert ingest.quarantined_rows(spark, f"{root}/quarantine").count() == 2
