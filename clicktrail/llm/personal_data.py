"""Personal data in texts, found by expanding anchors.

One Aho-Corasick automaton marks every place that personal data cannot do
without: at-signs, plus signs, digits, address schemes and words that announce
an identifier. A small parser for the kind of anchor then reads the text around
it to the borders of the address or number and checks what it read.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clicktrail.llm.text import chunks

# In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "address", "profile", "account", "secret")

ACCOUNT_CUES = ("account", "acct", "iban", "passport", "ssn", "konto", "compte", "cuenta")
SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "api-key", "apikey")

Span = tuple[int, int]
# Where a parser stopped reading, and the span if what it read is valid.
Found = tuple[int, Span | None]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_ACCENTED = frozenset(map(chr, range(0xC0, 0x250))) - {"×", "÷"}
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_WIDE_DOMAIN = re.compile("@[A-Za-z0-9À-ɏ-]+(?:\\.[A-Za-z0-9À-ɏ-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){0,3}")
_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WEB = re.compile(r"://[^\s<>\"'`|\\^{}]+")
_PERSON = re.compile(r"://(?:[^/?#]+@|[^/?#]+/(?:@|~|(?:users?|u|in|people|profiles?)/)[^/?#.]*\w)", re.I)
_ACCOUNT = re.compile(r"(?:\s{0,3}(?:number|no|nr|num|id)\b\.?)?\s{0,3}[:=#]?\s{0,3}"
                      r"([A-Z]{0,3}[0-9][A-Z0-9]*(?:-[A-Z0-9]+)*)(?![\w-])")
_IBAN = re.compile(r"[\s:=#]{0,5}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_SECRET = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?([^\s\"',;]{8,})")

_SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                      T.StructField("end", T.LongType())])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in each text.

    Added column (an existing one is replaced): personal, an array of kind,
    start and end (characters, end exclusive), by start and then in the order of
    KINDS. Spans of one kind never overlap; those of different kinds may.

    * email: ASCII address with a dotted domain; ip: four numbers up to 255;
      card: 12 to 19 digits with a valid check digit, single spaces or hyphens
      between them; phone: a plus sign and 9 to 15 digits;
    * address: a mail address with accented letters, whole; profile: a web
      address that names a user; account: a number that a word such as "account"
      or "IBAN" announces; secret: the value of a password, token or key.

    A text that is null or holds none has an empty array.
    """
    return _scanned(docs, "personal", T.ArrayType(_SPAN), _listed)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the kind, such as ``<EMAIL>``, in place of personal data in text.

    Spans that touch or overlap become one, named after the first. A null text
    stays null.
    """
    return _scanned(docs, "text", T.StringType(), _masked).select(docs.columns)


def spans_of(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of all personal data in ``text``, in no order."""
    free = dict.fromkeys(KINDS, 0)
    for last, (length, kinds) in _anchors().iter(text):
        for kind in kinds:
            if last >= free[kind]:
                found = _PARSERS[kind](text, last + 1 - length, last + 1, free[kind])
                if found:
                    free[kind], span = found
                    if span:
                        yield *span, kind


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    """Anchors with their length and the kinds that they may belong to."""
    kinds = {"@": ("email", "address"), "+": ("phone",), "://": ("profile",)}
    kinds |= dict.fromkeys("0123456789", ("ip", "card"))
    for cues, kind in ((ACCOUNT_CUES, "account"), (SECRET_CUES, "secret")):
        for cue in cues:
            kinds |= dict.fromkeys((cue, cue.capitalize(), cue.upper()), (kind,))
    automaton = ahocorasick.Automaton()
    for anchor, found in kinds.items():
        automaton.add_word(anchor, (len(anchor), found))
    automaton.make_automaton()
    return automaton


def _email(text: str, at: int, after: int, free: int, domain: re.Pattern = _DOMAIN,
           more: frozenset = frozenset()) -> Found | None:
    right = domain.match(text, at)
    start = at
    while right and start > free and (text[start - 1] in _LOCAL or text[start - 1] in more):
        start -= 1
    return (right.end(), (start, right.end())) if start < at else None


def _address(text: str, at: int, after: int, free: int) -> Found | None:
    found = _email(text, at, after, free, _WIDE_DOMAIN, _ACCENTED)
    if found and text[slice(*found[1])].isascii():
        return found[0], None
    return found


def _ip(text: str, at: int, after: int, free: int) -> Found:
    end = _DOTTED.match(text, at).end()
    parts = [part.lstrip("0") for part in text[at:end].split(".")]
    valid = len(parts) == 4 and all(len(part) < 4 and int(part or 0) < 256 for part in parts)
    return end, (at, end) if valid else None


def _card(text: str, at: int, after: int, free: int) -> Found:
    end = _CHAIN.match(text, at).end()
    digits = [int(c) for c in text[at:end] if c not in " -"] if end - at < 38 else []
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    valid = 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return end, (at, end) if valid else None


def _phone(text: str, at: int, after: int, free: int) -> Found | None:
    found = _PHONE.match(text, at)
    if not found:
        return None
    digits = sum(map(found[0].count, "0123456789"))
    return found.end(), found.span() if 9 <= digits <= 15 else None


def _profile(text: str, at: int, after: int, free: int) -> Found | None:
    start = at
    while start > free and (text[start - 1] in _LOCAL):
        start -= 1
    web = _WEB.match(text, at) if start < at else None
    if not web:
        return None
    end = at + len(web[0].rstrip(".,;:!?)]*"))
    return web.end(), (start, end) if _PERSON.match(text, at, end) else None


def _account(text: str, at: int, after: int, free: int) -> Found | None:
    if at and text[at - 1].isalnum():
        return None
    iban = _IBAN.match(text, after)
    for end in range(iban.end(), iban.start(1) + 14, -1) if iban else ():
        code = text[iban.start(1):end].replace(" ", "")
        if (not text[end:end + 1].isalnum() and text[end - 1] != " "
                and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1):
            return end, (iban.start(1), end)
    number = _ACCOUNT.match(text, after)
    if not number:
        return None
    return number.end(), number.span(1) if sum(map(number[1].count, "0123456789")) >= 6 else None


def _secret(text: str, at: int, after: int, free: int) -> Found | None:
    value = _SECRET.match(text, after)
    if not value:
        return None
    return value.end(), value.span(1) if any(c in value[1] for c in "0123456789") else None


_PARSERS: dict[str, Callable[[str, int, int, int], Found | None]] = {
    "email": _email, "address": _address, "ip": _ip, "card": _card, "phone": _phone,
    "profile": _profile, "account": _account, "secret": _secret}


def _ordered(text: str | None) -> list[tuple[int, int, str]]:
    return sorted(spans_of(text or ""), key=lambda span: (span[0], KINDS.index(span[2])))


def _listed(text: str | None) -> list[dict]:
    return [{"kind": kind, "start": start, "end": end} for start, end, kind in _ordered(text)]


def _masked(text: str | None) -> str | None:
    pieces, at = [], 0
    for start, end, kind in _ordered(text):
        if start > at or not pieces:
            pieces += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*pieces, text[at:]]) if pieces else text


def _scanned(docs: DataFrame, column: str, kind: T.DataType, read: Callable) -> DataFrame:
    """``docs`` with ``column``, last, holding what ``read`` makes of each text."""
    kept = [field for field in docs.schema if field.name != column]
    schema = T.StructType([*kept, T.StructField(column, kind)])
    return docs.mapInArrow(partial(_read_texts, column=column, read=read), schema)


def _read_texts(batches: Iterable[pa.RecordBatch], column: str, read: Callable) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    kind = pa.string() if column == "text" else pa.list_(span)
    for piece, _, _ in chunks(batches):
        found = pa.array([read(text) for text in piece.column("text").to_pylist()], kind)
        kept = [name for name in piece.schema.names if name != column]
        yield pa.RecordBatch.from_arrays([*[piece.column(name) for name in kept], found], [*kept, column])
