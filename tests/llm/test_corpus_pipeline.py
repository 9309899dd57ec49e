"""The corpus pipeline on rows whose ids repeat or are null. All texts are made up."""

from __future__ import annotations

import random

from clicktrail.llm.text import stored
from corpus_pipeline import known_language, one_of_each_group, without_repeats
from tests.llm.test_corpus_operators import words


def test_rows_with_repeated_and_null_ids(spark):
    chance = random.Random(7)
    texts = [words(chance, "aa", 80) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts[:36])] + [
        (3, texts[3]), (4, texts[36]), (None, texts[37]), (None, texts[38]), (None, texts[38]), (50, texts[39])]
    docs = spark.createDataFrame([(k, t, "aa", len(t)) for k, t in rows],
                                 "doc_id long, text string, lang string, n_chars long")
    for stage in (known_language, one_of_each_group, without_repeats):
        docs = stored(stage(spark, docs, ""), "corpus")
    assert sorted(r.text for r in docs.collect()) == sorted(texts)
