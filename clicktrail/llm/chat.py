"""Chat transcripts as plain text: recovering who speaks, and writing it uniformly.

A hidden Markov model reads a transcript line by line. Its states are the roles,
each with a first line of a turn and further lines. What a line shows is its
speaker marker ("User:", "### Assistant:", "<|system|>" and the like), its
length and how it ends. The Viterbi path gives the turns, also where markers are
missing. All probabilities are counted on transcripts with known turns.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A name of up to three words that punctuation sets apart from what follows.
_MARKER = re.compile(r"[ \t]*(?:[#*<\[|(>-]+[ \t]*)*([^\W\d_]+(?:[ _-][^\W\d_]+){0,2})[ \t]*"
                     r"(?:\*\*)?(?::(?:\*\*)?|\|?>|[\])]:?)(?:[ \t]+|$)")
_TURNS = T.ArrayType(T.StructType([T.StructField("role", T.StringType()),
                                   T.StructField("text", T.StringType())]))


# What a transcript adds to the training of the model at most.
EXCERPT_TURNS, EXCERPT_CHARACTERS = 50, 2000
_STEPS = 1 << 30


class ChatModel(NamedTuple):
    """States are (role, 0 for a first line, 1 for others); all values are log odds."""

    states: list[tuple[str, int]]
    start: np.ndarray
    moves: np.ndarray
    signs: dict[str, np.ndarray]
    unseen: dict[str, np.ndarray]
    markers: frozenset[str]


def fit_chat_model(labelled: DataFrame, most: int = 2000) -> ChatModel:
    """Count the model on ``labelled``: transcript_id and turns (role, text).

    A turn's text is what stands in the transcript, marker included. About ``most``
    transcripts, chosen by a hash of their ids, are brought to the driver, of each
    the first EXCERPT_TURNS turns and EXCERPT_CHARACTERS of every turn. Turns
    without role or text are left out.
    """
    labelled = labelled.where("size(turns) > 0")
    share = min(1.0, most / max(1, labelled.count()))
    chosen = F.pmod(F.xxhash64("transcript_id"), F.lit(_STEPS)) < int(share * _STEPS)
    excerpt = F.transform(F.slice("turns", 1, EXCERPT_TURNS), lambda turn: F.struct(
        turn["role"].alias("role"), F.substring(turn["text"], 1, EXCERPT_CHARACTERS).alias("text")))
    rows = labelled.where(chosen).select(excerpt.alias("turns")).limit(2 * most).collect()
    chats = [[(t.role, (t.text or "").split("\n")) for t in r.turns if t.role and t.text] for r in rows]
    roles = sorted({role for chat in chats for role, _ in chat})
    states = [(role, more) for role in roles for more in (0, 1)]
    n = len(states)
    start, moves, signs = np.full(n, 0.01), np.full((n, n), 0.01), {}
    markers: Counter[str] = Counter()
    for chat in chats:
        before = None
        for role, lines in chat:
            for number, line in enumerate(lines):
                state = 2 * roles.index(role) + (number > 0)
                if before is None:
                    start[state] += 1
                else:
                    moves[before, state] += 1
                before = state
                for sign in _signs(line):
                    signs.setdefault(sign, np.zeros(n))[state] += 1
                if number == 0 and (found := _MARKER.match(line)):
                    markers[found[1].lower()] += 1
    for more in range(1, n, 2):  # a further line only follows lines of its own turn
        start[more] = 1e-9
        moves[[s for s in range(n) if s // 2 != more // 2], more] = 1e-9
    kinds: dict[str, np.ndarray] = {}
    for sign, counts in signs.items():
        kinds[sign.split()[0]] = kinds.get(sign.split()[0], np.ones(n)) + counts + 0.1
    return ChatModel(states, np.log(start / start.sum()) if n else start,
                     np.log(moves / moves.sum(1, keepdims=True)) if n else moves,
                     {s: np.log((c + 0.1) / kinds[s.split()[0]]) for s, c in signs.items()},
                     {kind: np.log(0.1 / total) for kind, total in kinds.items()},
                     frozenset(m for m, count in markers.items() if count > 1))


def _signs(line: str) -> list[str]:
    """What a line shows, one sign of each kind."""
    marker, text = _MARKER.match(line), line.rstrip()
    return [f"marker {marker[1].lower() if marker else ''}",
            f"length {int(math.log2(len(text) + 1)) // 2}",
            f"end {text[-1] if text and not text[-1].isalnum() else ''}"]


def viterbi(model: ChatModel, lines: list[str]) -> list[int]:
    """The likeliest states of the lines."""
    seen, back = [], []
    for line in lines:
        seen.append(sum(model.signs.get(s, model.unseen[s.split()[0]]) for s in _signs(line)))
    best = model.start + seen[0]
    for now in seen[1:]:
        ways = best[:, None] + model.moves
        back.append(ways.argmax(0))
        best = ways.max(0) + now
    path = [int(best.argmax())]
    for came in reversed(back):
        path.append(int(came[path[-1]]))
    return path[::-1]


def read_turns(text: str | None, model: ChatModel) -> list[dict[str, str]]:
    """The turns of a transcript without their markers; none without text."""
    turns: list[dict[str, str]] = []
    if not text or not text.strip() or not model.states:
        return turns
    lines = text.split("\n")
    for line, state in zip(lines, viterbi(model, lines)):
        role, more = model.states[state]
        if more and turns:
            turns[-1]["text"] += "\n" + line
            continue
        marker = _MARKER.match(line)
        if marker and marker[1].lower() in model.markers:
            line = line[marker.end():]
        turns.append({"role": role, "text": line})
    return [{"role": t["role"], "text": t["text"].strip()} for t in turns]


def format_chats(transcripts: DataFrame, model: ChatModel) -> DataFrame:
    """``transcripts`` with turns (role, text) and chat, the uniform rendering.

    ``transcripts`` needs text; existing columns of the added names are
    replaced. Each turn is written as "<|im_start|>role", its text and
    "<|im_end|>", on lines of their own; such marks inside a text lose their
    bars. Null, blank and markerless single-line texts are no errors: the first
    two have no turns and an empty chat, the last has the likeliest role.
    """
    transcripts = transcripts.drop("turns", "chat")
    schema = T.StructType([*transcripts.schema.fields, T.StructField("turns", _TURNS)])
    body = "regexp_replace(t.text, '<[|](im_start|im_end)[|]>', '<$1>')"
    return transcripts.mapInArrow(partial(_read, model=model), schema).withColumn("chat", F.expr(
        f"array_join(transform(turns, t -> concat('<|im_start|>', t.role, '\\n', {body},"
        " '\\n<|im_end|>\\n')), '')"))


def _read(batches: Iterable[pa.RecordBatch], model: ChatModel) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        for low in range(0, batch.num_rows, 256):
            piece = batch.slice(low, 256)
            texts = piece.column(piece.schema.get_field_index("text"))
            turns = pa.array([read_turns(t.as_py(), model) for t in texts], kind)
            yield pa.RecordBatch.from_arrays([*piece.columns, turns], [*piece.schema.names, "turns"])
