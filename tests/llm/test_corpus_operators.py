"""Corpus operators against brute force, held-out labels and odd rows. All texts are made up."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicktrail.llm import contamination
from clicktrail.llm.chat import fit_chat_model, format_chats
from clicktrail.llm.contamination import find_contamination
from clicktrail.llm.language import fit_language_model, identify_language
from clicktrail.llm.mixing import mix_sources
from clicktrail.llm.nearest_vectors import nearest_vectors
from clicktrail.llm.page_samples import labelled_pages
from clicktrail.llm.page_text import extract_text, fit_page_model, main_text, parse_page
from clicktrail.llm.quality import fit_quality_model, score_quality
from clicktrail.llm.repeated_passages import remove_repeated_passages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "ein"], "cc": ["eau", "é", "oi", "que"]}


def words(chance: random.Random, language: str, n: int) -> str:
    return " ".join("".join(chance.choices(SYLLABLES[language], k=chance.randint(1, 4))) for _ in range(n))


def test_mix_meets_targets(spark):
    sizes = {"a": 100, "b": 1000, "c": 4000, None: 50, "empty": 0}
    docs = [(i, "w " * (n // 10), s, "x") for j, (s, n) in enumerate(sizes.items())
            for i in range(j * 10, j * 10 + 10)] + [(99, None, "a", "x")]
    rows = mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string, taken string")).collect()
    assert len(rows) == 51 and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    total, caps = sum(sizes.values()), {s: 2.0 * n for s, n in sizes.items()}
    order = sorted((s for s in sizes if s), key=str) + [None]
    weights, target = dict(zip(order, [5, 2, 1, 5, 2])), {}
    while len(target) < len(sizes):  # share by weight; fix whoever is above its cap; share again
        rest = 1.5 * total - sum(target.values())
        free = {s: weights[s] for s in sizes if s not in target}
        share = {s: rest * w / sum(free.values()) for s, w in free.items()}
        above = {s: caps[s] for s in free if share[s] > caps[s]}
        target |= above or share
    for s in sizes:
        own = [r for r in rows if r.source == s]
        assert own[0].target == pytest.approx(target[s]) and own[0].source_size == sizes[s]
        assert abs(sum(r.taken for r in own) - target[s]) <= len(own) / 2


def test_repeated_passages_keep_their_first_place(spark):
    chance = random.Random(0)
    passage = ". ".join(words(chance, "aa", 12) for _ in range(5)) + "."
    own = [words(chance, "bb", 30) + "." for _ in range(4)]
    texts = {1: own[0] + " " + passage, 2: passage + "\n" + own[1], 3: own[2] + "\n" + passage.upper() + "\nEnd é.",
             4: own[3] + " Hi.", 5: "Hi.", 6: None, 7: "", 8: passage}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, removed int")
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert {k: r.text for k, r in rows.items()} == {
        1: texts[1], 2: own[1], 3: own[2] + "\nEnd é.", 4: texts[4], 5: "Hi.", 6: None, 7: "", 8: ""}
    start, end = rows[3].removed[0]
    assert texts[3][start:end].strip() == passage.upper() and rows[1].removed == []


def test_short_lines_and_passages_inside_sentences_repeat(spark):
    chance = random.Random(6)
    own = [words(chance, "bb", 30) for _ in range(8)]
    part, han = words(chance, "aa", 40), "".join(chr(chance.randrange(0x4E00, 0x9000)) for _ in range(60))
    thai = "".join(chr(chance.randrange(0x0E01, 0x0E2F)) for _ in range(300))
    texts = {1: f"{own[0]} {part} {own[1]}.\n- Read more\n- {own[2]}", 2: f"{own[3]} {part} {own[4]}.\n* read more!\n- New",
             3: f"{own[5]}. Read more {own[6]}", 4: f"一{han}。", 5: f"二三{han}四", 6: f"ก{thai}", 7: f"{own[7]} {thai}",
             8: "la " * 60, 9: "---\n---"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert rows[2].text == f"{own[3]} {own[4]}.\n- New"
    assert rows[5].text == "二三四" and len(rows[7].text) < len(own[7]) + 20
    assert rows[8].text.split() == ["la"] * 25
    assert all(rows[k].text == texts[k] for k in (1, 3, 4, 6, 9))
    for key, row in rows.items():
        gone = {i for span in row.removed for i in range(span.start, span.end)}
        assert row.text == "".join(c for i, c in enumerate(texts[key]) if i not in gone)


def test_repeated_runs_equal_brute_force(spark):
    chance = random.Random(8)
    pool = [words(chance, "aa", 60).split() for _ in range(4)]
    texts = {}
    for key in range(60):
        out = []
        for _ in range(chance.randint(1, 4)):
            low = chance.randrange(50)
            out += [*chance.choice(pool)[low:low + chance.randint(3, 40)], f"n{chance.randrange(10 ** 9)}"]
        texts[key] = " ".join(out)
    expected, seen = {}, {}
    for key, text in texts.items():
        own, gone = text.split(), set()
        for i in range(len(own) - 7):
            doc, place = seen.setdefault(tuple(own[i:i + 8]), (key, i))
            if (doc, place) != (key, i):
                gone |= set(range(max(i, place + 8) if doc == key else i, i + 8))
        expected[key] = [w for i, w in enumerate(own) if i not in gone]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text.split() for r in remove_repeated_passages(docs, 8).collect()} == expected


@pytest.mark.parametrize("part_bytes", [2 << 20, 300])
def test_contamination_equals_brute_force(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(contamination, "AUTOMATON_BYTES", part_bytes)
    chance = random.Random(4)
    items = [(i, words(chance, "aa", n)) for i, n in enumerate([30, 20, 13, 3, 1])] + [(7, None), (8, "!!"), (None, "éa éa x")]
    texts = {0: None, 1: "", 2: "...", 3: items[0][1].upper().replace(" ", ", "), 4: "éa-éa X"}
    for i in range(5, 60):
        part = chance.choice(items[:3])[1].split()
        low = chance.randrange(len(part))
        texts[i] = " ".join([words(chance, "bb", 9), *part[low:low + 16], words(chance, "bb", chance.randint(0, 400))])
    split = lambda t: re.findall("[a-z0-9\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = find_contamination(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == set(texts)
    for key, text in texts.items():
        own, hit, ids = split(text), set(), set()
        for item, other in items:
            other = split(other)
            n = min(13, len(other))
            windows = {tuple(other[i:i + n]) for i in range(len(other) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    ids |= {str(item)} - {"None"}
        row = rows[key]
        assert (row.n_words, [h.word for h in row.hits], row["items"]) == (len(own), sorted(hit), sorted(ids))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
        assert all(split(text[h.start:h.end]) == [own[h.word]] for h in row.hits)


@pytest.mark.parametrize("part_bytes", [20 << 20, 100])
def test_contamination_of_rows_with_repeated_and_null_ids(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(contamination, "AUTOMATON_BYTES", part_bytes)
    chance = random.Random(5)
    items = [(i, words(chance, "aa", 20)) for i in range(4)]
    docs = [(1, items[0][1]), (1, "clean"), (None, items[1][1]), (None, "clean too"), (2, "x"), (2, "x")]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(r.text for r in found) == sorted(text for _, text in docs)
    assert {r.text for r in found if r.contaminated} == {items[0][1], items[1][1]}


def test_language_of_held_out_texts(spark):
    chance = random.Random(1)
    docs = spark.createDataFrame([(i, words(chance, lang, chance.choice([5, 50, 500])), lang)
                                  for i in range(600) for lang in [chance.choice(list(SYLLABLES))]],
                                 "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id < 400"))
    rows = identify_language(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("é",)], "text string")
    assert [r.lang_pred == "und" for r in identify_language(odd, model).collect()] == [True, True, True, False]
    nothing = fit_language_model(docs.where("false"))
    assert identify_language(odd, nothing).where("lang_pred <> 'und' or lang_accepted").isEmpty()


def test_quality_of_held_out_texts(spark):
    chance = random.Random(2)
    rows = [(i, words(chance, "aa", 60).replace(" ", "!! " if i % 3 == 0 else " "), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = fit_quality_model(docs.where("doc_id < 400"))
    scored = score_quality(docs.where("doc_id >= 400"), weights).collect()
    assert np.mean([(r.quality_score > 0.5) == r.quality for r in scored]) > 0.95
    odd = score_quality(spark.createDataFrame([(None,), ("",)], "text string"), weights).collect()
    assert 0 <= odd[0].quality_score == odd[1].quality_score <= 1


def test_main_text_of_a_page(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Menu</a></ul></nav>"
            "<div class='ad'>Buy this.</div><article><h1>Title &amp; more</h1><p><b>First  line<br>goes on<p>Second &lt;p&gt;"
            " paragraph with enough words to be read as one.</article><div class='comments'><p>I was here first.</div>"
            "<footer>&copy; nobody</footer>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<"), (5, "<p <a b='")], "page_id long, html string")
    rows = {r.page_id: r.main_text for r in extract_text(pages, fit_page_model(labelled_pages())).collect()}
    assert rows[1] == ("Title & more\nFirst line goes on\nSecond <p> paragraph with enough words to be read as one.")
    assert rows[2] == rows[3] == ""


def test_an_empty_icon_hides_nothing():
    page = parse_page("<p><svg class='i'/>Before<svg><path/>no</svg> after</p>")
    assert "".join(text for _, text in page.texts) == "Before after"


def test_nearest_vectors_recall_and_ties(spark):
    chance = np.random.default_rng(0)
    data = chance.normal(size=(3000, 16)).round(3)
    data[100:160] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [
        (5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0]), (5250, [])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    data = data.astype(np.float32).astype(float)
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    near: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        near.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(unit[r.query_id] @ unit[r.vec_id], abs=1e-12)
    assert set(near) == set(range(0, 3000, 50)) and near[100] == [101, 102, 103, 104, 105]
    hits = [len(set(near[q]) & set(np.argsort(-np.where(np.arange(3000) == q, -2, unit @ unit[q]), kind="stable")[:5]))
            for q in near]
    assert np.mean(hits) / 5 > 0.9


def test_ties_between_many_vectors_go_to_the_smallest_ids(spark):
    rows = [(i, [float(i + 1), 2.0 * (i + 1), 3.0 * (i + 1)]) for i in reversed(range(200))]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 150)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [0, 1, 2, 3, 4]


def test_chats_are_read_back(spark):
    chance = random.Random(3)
    marks = [{"user": "User: ", "assistant": "Assistant: "}, {"user": "### Human: ", "assistant": "### Bot: "}]
    chats = []
    for i in range(300):
        turns = [(role, words(chance, "aa", 8) + ("?" if role == "user" else ".\n" + words(chance, "bb", 20) + "."))
                 for _ in range(chance.randint(1, 3)) for role in ("user", "assistant")]
        chats.append((i, [(role, marks[i % 2][role] + text) for role, text in turns], turns))
    given = spark.createDataFrame([c[:2] for c in chats], "transcript_id long, turns array<struct<role: string, text: string>>")
    model = fit_chat_model(given.where("transcript_id < 200"))
    texts = given.select("transcript_id", F.array_join("turns.text", "\n").alias("text")).where("transcript_id >= 200")
    odd = spark.createDataFrame([(-1, None), (-2, " \n"), (-3, "x")], "transcript_id long, text string")
    rows = {r.transcript_id: r for r in format_chats(texts.unionByName(odd), model).collect()}
    assert np.mean([[tuple(t) for t in rows[i].turns] == turns for i, _, turns in chats[200:]]) > 0.95
    assert rows[-1].turns == rows[-2].turns == [] and rows[-1].chat == "" and len(rows[-3].turns) == 1
    assert rows[250].chat.startswith("<|im_start|>user\n") and rows[250].chat.endswith("\n<|im_end|>\n")


@pytest.mark.parametrize("part", ["<a ", "<b>", "<div>", "<p><table><div>", "<a b=\"", "<!", "<script </script", "<li>"])
def test_broken_pages_take_time_in_proportion(part):
    model = fit_page_model(labelled_pages())
    began = time.process_time()
    main_text("<p>Some text before.</p>" + part * (1_000_000 // len(part)), model)
    assert time.process_time() - began < 20


def test_unclosed_tag_ends_the_page_and_quotes_need_a_value():
    assert [t for _, t in parse_page("<p don't>one</p> two <a href='x' three").texts] == ["one", " two "]
    assert [t for _, t in parse_page("<p a = \"x > y\" b='>'>one<br/>two").texts] == ["one", " ", "two"]


def test_repeated_rows_lose_only_what_stood_before(spark):
    rows = [(0, "x one\ny two\ny three"), *[(1, "x one\nunique line\ny two\ny three")] * 2, (None, "y two"), (None, "y two")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.text.strip()) for r in found), key=str) == [
        (0, "x one\ny three"), (1, "unique line"), (1, "unique line"), (None, "y two"), (None, "y two")]


def test_nearest_vectors_of_repeated_rows_and_ids(spark):
    chance = np.random.default_rng(5)
    vectors = [(i, v.tolist()) for i, v in enumerate(chance.normal(size=(60, 4)))]
    schema = "vec_id long, embedding array<double>"
    once, twice = (sorted(tuple(r) for r in nearest_vectors(
        spark.createDataFrame(rows, schema), F.col("vec_id") % 10 == 0, probed=1.0).collect())
        for rows in (vectors, vectors * 2 + [(None, [1.0, 2.0, 3.0, 4.0])]))
    assert once == twice and len(once) == 30
    other = [(1, (-np.array(vectors[0][1])).tolist())]
    found = nearest_vectors(spark.createDataFrame(vectors[:8] + other, schema), F.col("vec_id") == 0, probed=1.0).collect()
    assert len({r.vec_id for r in found}) == 5


@pytest.mark.parametrize("window", [1, 2, 5, 6])
def test_blocks_find_every_window(window):
    chance = random.Random(window)
    for _ in range(1500):
        items = tuple((str(i), " ".join(chance.choices("abc", k=chance.randint(0, 3 * window)))) for i in range(3))
        text = chance.choices("abcd", k=30)
        batch = pa.RecordBatch.from_pydict({"text": [" ".join(text)]})
        row = next(contamination._scan([batch], items, window)).to_pylist()[0]
        hit, owners = set(), set()
        for name, item in items:
            item = item.split()
            n = min(window, len(item))
            for i, j in ((i, j) for i in range(31 - n) for j in range(len(item) - n + 1) if n):
                if text[i:i + n] == item[j:j + n]:
                    hit |= set(range(i, i + n))
                    owners.add(name)
        assert ([h["word"] for h in row["hits"]], row["items"]) == (sorted(hit), sorted(owners))
