"""Personal data against plain patterns. All addresses, numbers and secrets are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from clicktrail.llm.personal_data import find_personal_data, mask_personal_data, spans_of
from clicktrail.llm.queries import personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value // 10 + value % 10
    return total % 10 == 0


def by_pattern(text: str) -> list[tuple[int, int, str]]:
    """Every match of the patterns that passes its check."""
    checks = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
              "card": lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d),
              "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15}
    return sorted((*m.span(), kind) for kind, pattern in PATTERNS.items()
                  for m in re.finditer(pattern, text) if checks[kind](m[0]))


def test_same_spans_as_plain_patterns():
    chance = random.Random(3)
    parts = ["@", ".", "a", "b-", "1", "0", "25", "256", "+4", " ", "-", "(", ")", "é", "x@y.zz", "4111 1111 1111 1111",
             "10.0.0.1", "+1 (017) 555-7713", "..", "\n", "９", "中", "4111111111111", "%", "1.2.3.4.5.6.7.8"]
    for _ in range(20000):
        text = "".join(chance.choices(parts, k=chance.randint(0, 14)))
        found = sorted(s for s in spans_of(text) if s[2] in PATTERNS)
        assert found == by_pattern(text), text


@pytest.mark.parametrize("text, kind, part", [
    ("Write to jörg.müller@bücher.de today", "address", "jörg.müller@bücher.de"),
    ("see https://example.org/users/jane_doe.", "profile", "https://example.org/users/jane_doe"),
    ("ftp://jane:pw@example.org/x", "profile", "ftp://jane:pw@example.org/x"),
    ("IBAN: DE89 3704 0044 0532 0130 00 AND MORE", "account", "DE89 3704 0044 0532 0130 00"),
    ("Account no. 12345678.", "account", "12345678"),
    ('token = "04dbebab91ab85687d33"', "secret", "04dbebab91ab85687d33")])
def test_further_kinds(text, kind, part):
    assert [text[s:e] for s, e, k in spans_of(text) if k == kind] == [part]


@pytest.mark.parametrize("text", [
    "", "no data", "https://example.org/news/2024", "the account of 1999 events", "raccompte 123456789",
    "a token of thanks", "IBAN: DE00 3704 0044 0532 0130 00", "secret = unknownvalue", "@ + ://"])
def test_clean_texts(text):
    assert list(spans_of(text)) == []


def test_odd_rows_and_long_texts(spark):
    long = "1." * 300_000 + " " + "a" * 300_000 + "@" * 1000 + " b@c.de"
    rows = [(1, None, 5), (2, "", 6), (None, "b@c.de +1 (017) 555-7713", 7), (4, long, 8), (2, "b@c.deb@c.de", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal int")
    found = {(r.doc_id, r.text): [tuple(s) for s in r.personal] for r in find_personal_data(docs).collect()}
    assert found[1, None] == found[2, ""] == []
    assert found[None, rows[2][1]] == [("email", 0, 6), ("phone", 7, 24)]
    assert found[4, long][-1] == ("email", len(long) - 6, len(long))
    assert found[2, rows[4][1]] == [("email", 0, 7)]
    assert find_personal_data(docs.limit(0)).count() == 0
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert [r.text for r in masked.where("personal < 8").orderBy("personal").collect()] == [None, "", "<EMAIL> <PHONE>"]


def test_job_counts_base_kinds_and_lists_all(spark, tmp_path):
    text = 'a@b.cc é 4111 1111 1111 1111 token = "ab12cd34ef"'
    spark.createDataFrame([(7, text), (8, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    full, empty = personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert (full.n_email, full.n_ip, full.n_card, full.n_phone) == (1, 0, 1, 0)
    assert full.spans == "email:0:6,card:9:28,secret:38:48"
    assert full.base_sha256 == hashlib.sha256(b"email:0:6,card:9:28").hexdigest()
    assert empty.spans == "" and empty.base_sha256 == hashlib.sha256(b"").hexdigest()
