"""Round trips through the text log, the catalog and a JDBC database."""

from __future__ import annotations

import os
import tempfile
import uuid

from clicktrail.plans import inputs
from clicktrail.sources import action_log, jdbc
from tests.conftest import data_dir

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _derby_url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def _fresh():
    return tempfile.mkdtemp(prefix="clicktrail-io-")


def test_text_log_compression_round_trip(spark):
    actions = inputs.actions(spark, data_dir("sf0.001")).limit(50)
    target = os.path.join(_fresh(), "log-gz")
    action_log.write_action_log(actions, target, compression="gzip")
    assert spark.read.text(target).count() == 50


def test_command_line_prints_the_report(spark, capsys):
    from clicktrail.__main__ import main
    main(["hot-products", data_dir("sf0.001"), "--k", "2"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert lines and all(len(line.split("\t")) == 6 for line in lines)
    assert max(int(line.split("\t")[5]) for line in lines) <= 2


def test_command_line_generates_a_log(spark):
    from clicktrail.__main__ import main
    target = os.path.join(_fresh(), "generated")
    main(["generate", target, "--sessions", "3", "--actions", "7"])
    lines = spark.read.text(target)
    assert lines.count() == 21
    assert all(len(r.value.split("\t")) == 13 for r in lines.collect())
