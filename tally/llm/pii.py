"""Find personal data in text, also where it was disguised, and mask it.

Plain e-mail addresses, IPv4 addresses, card numbers and phone numbers are matched in the text as
it stands. Disguised ones are found in a normalised copy: look-alike letters and full-width
characters become ASCII, spelled digits become figures, and ``(at)`` or ``dot`` become the signs
they stand for. The copy remembers which source characters each of its characters came from, so
what is found there is reported, and masked, at its place in the source.

Single words such as "one" are common in prose, and turned into a figure one would spoil a card
number that it follows. So there are two copies: one with long runs of spelled digits only, and one
with all of them, which is searched for numbers alone since addresses may hold such words as they are.

A null text counts as empty. Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.batches import map_columns
from tally.session import ship_package
from tally.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed. The last four are the
#: disguised forms of the first four.
KINDS = ("email", "ip", "card", "phone",
         "hidden_email", "hidden_ip", "hidden_card", "hidden_phone")


class Span(NamedTuple):
    start: int
    rank: int
    stop: int


# The patterns start only where a match can start, so long runs of letters or digits cost one pass.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SEPARATORS = str.maketrans("", "", " ().-+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            yield start, found.end()
            free = found.end()


def _is_small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches per kind that pass the kind's own test."""
    spans = []
    if "@" in text:
        spans += [Span(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(map(_is_small, m[0].split("."))):
            spans.append(Span(m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].translate(_SEPARATORS)
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(Span(m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(m[0].translate(_SEPARATORS)) <= 15:
                spans.append(Span(m.start(), 3, m.end()))
    spans.sort()
    return spans


#: Cyrillic and Greek letters that look like Latin ones, each above its look-alike.
LOOK_ALIKES = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοανρ",
    "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXoavp",
) | {0xFF01 + i: 0x21 + i for i in range(94)} | dict.fromkeys((0xA0, 0x2007, 0x202F, 0x3000), " ")
DIGIT_NAMES = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
_FOREIGN = re.compile(f"[{re.escape(''.join(map(chr, LOOK_ALIKES)))}]")
_NAMES = "|".join(DIGIT_NAMES)
#: What a disguise may look like: a bracketed sign or word, "at" and "dot" as words between parts
#: of an address, characters without width, and spelled digits.
_DISGUISE = re.compile(
    rf"""(?P<at>(?:(?<!\s)\s++)?[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*)
    |(?P<dot>(?:(?<!\s)\s++)?[\[({{<]\s*(?:dot|\.)\s*[\])}}>]\s*)
    |(?P<words>(?<=[A-Za-z0-9_])[ ]at[ ](?=[A-Za-z0-9-]+(?:[ ]dot[ ]|\s*[\[({{<]\s*(?:dot|\.))))
    |(?P<dots>(?<=[A-Za-z0-9])[ ]dot[ ](?=[A-Za-z0-9]))
    |(?P<nothing>[​-‍⁠﻿­]+)
    |(?P<digits>\b(?:{_NAMES})(?:[ -]+(?:{_NAMES}))*\b)""",
    re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_DIGIT_NAME = re.compile(_NAMES, re.IGNORECASE)
_HINTS = re.compile(
    r"[\[({<]\s*(?:at|@|dot|\.)|[ ]dot[ ]|[​-‍⁠﻿­]"
    rf"|(?:{_NAMES})[ -]+(?:{_NAMES})[ -]", re.IGNORECASE | re.ASCII
)
#: Spelled digits in a run that is taken for a number wherever it stands.
LONG_RUN = 4
#: A spelled digit with another digit, spelled or not, next to it.
_SPELLED = re.compile(
    rf"\b(?:{_NAMES})\b(?:[^A-Za-z0-9]|\bdot\b)*+(?:[0-9]|(?:{_NAMES})\b)"
    rf"|[0-9](?:[^A-Za-z0-9]|\bdot\b)*+(?:{_NAMES})\b", re.IGNORECASE | re.ASCII
)


class Normalised(NamedTuple):
    """A normalised text made of pieces; ``made[i]`` and ``source[i]`` are where piece i begins
    in it and in the source. A copied piece maps character by character, a replaced one as a whole.
    """

    text: str
    made: list[int]
    source: list[int]
    copied: list[bool]

    def place(self, start: int, stop: int) -> tuple[int, int]:
        """The source span that the normalised span ``start:stop`` came from."""
        first = bisect_right(self.made, start) - 1
        last = bisect_right(self.made, stop - 1) - 1
        begin = self.source[first] + (start - self.made[first]) * self.copied[first]
        if self.copied[last]:
            return begin, self.source[last] + stop - self.made[last]
        return begin, self.source[last + 1]


def _last_sign(text: str, stop: int) -> int:
    """Where the last character before ``stop`` that is no separator ends; two are looked past."""
    return stop - len(text[max(0, stop - 2):stop]) + len(text[max(0, stop - 2):stop].rstrip(" -"))


def normalise(plain: str, shortest: int = LONG_RUN, ends: frozenset[int] = frozenset()) -> Normalised:
    """Undo disguises, spelled digits in runs of at least ``shortest``; look-alikes are ASCII.

    ``ends`` are places where complete numbers end: a few spelled digits after one stay words.
    """
    parts, made, source, copied = [], [], [], []
    length = at = 0

    def add(part: str, begin: int, is_copy: bool) -> None:
        nonlocal length
        if part:
            parts.append(part)
            made.append(length)
            source.append(begin)
            copied.append(is_copy)
            length += len(part)

    for m in _DISGUISE.finditer(plain):
        names = []
        if m.lastgroup == "digits":
            names = list(_DIGIT_NAME.finditer(plain, m.start(), m.end()))
            if len(names) < shortest or (
                len(names) < LONG_RUN and _last_sign(plain, m.start()) in ends
            ):
                continue
        add(plain[at:m.start()], at, True)
        if names:
            for name in names:
                add(DIGIT_NAMES[name[0].lower()], name.start(), False)
        elif m.lastgroup != "nothing":
            add("@" if m.lastgroup in ("at", "words") else ".", m.start(), False)
        at = m.end()
    add(plain[at:], at, True)
    made.append(length)
    source.append(len(plain))
    copied.append(True)
    return Normalised("".join(parts), made, source, copied)


def _outside(found: list[Span], known: list[Span]) -> list[Span]:
    """The spans in ``found`` that lie wholly inside none of ``known``."""
    starts = sorted((s.start, s.stop) for s in known)
    reach = list(accumulate((stop for _, stop in starts), max, initial=0))
    return [s for s in found if reach[bisect_right(starts, s.start, key=itemgetter(0))] < s.stop]


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text: the plain ones, and disguised ones that no plain one covers.

    Of a disguised address, a part may look like a plain one; both are then listed.
    """
    if not text:
        return []
    spans = plain_spans(text)
    foreign = not text.isascii() and _FOREIGN.search(text)
    plain = text.translate(LOOK_ALIKES) if foreign else text
    copies = []
    if foreign or _HINTS.search(plain):
        copies.append((normalise(plain), 0))
    if _SPELLED.search(plain):
        complete = frozenset(s.stop for s in spans if s.rank > 0)
        copies.append((normalise(plain, 1, complete), 1))
    for normalised, least in copies:
        hidden = []
        for start, rank, stop in plain_spans(normalised.text):
            if rank >= least:
                begin, end = normalised.place(start, stop)
                hidden.append(Span(begin, rank + 4, end))
        spans += _outside(hidden, spans)
    return sorted(spans)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.rank]}:{s.start}:{s.stop}" for s in spans)


def mask(text: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets, such as ``[email]``.

    Of overlapping spans the one that starts first is named and all of their characters go.
    """
    if not text:
        return text
    parts, at = [], 0
    for start, rank, stop in find_spans(text):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[rank].removeprefix('hidden_')}]"]
        at = max(at, stop)
    return "".join([*parts, text[at:]])


def _masked(texts: pd.Series) -> pd.Series:
    return texts.map(mask)


def mask_personal_data(rows: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, with personal data in ``text`` masked; null stays null."""
    masked = F.pandas_udf(_masked, "string")
    ship_package(rows.sparkSession)
    return rows.withColumn(text, masked(F.col(f"`{text}`")))


def _scanned(doc_ids: list[int], texts: list[str | None]) -> dict:
    found = [find_spans(text) for text in texts]
    counts = {
        f"n_{kind}": [sum(s.rank == rank for s in spans) for spans in found]
        for rank, kind in enumerate(KINDS[:4])
    }
    base = [listed([s for s in spans if s.rank < 4]) for spans in found]
    return counts | {
        "doc_id": doc_ids,
        "base_sha256": [hashlib.sha256(b.encode()).hexdigest() for b in base],
        "spans": [listed(spans) for spans in found],
    }


def run_personal_data_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of plain spans, their digest, and all spans."""
    return map_columns(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        _scanned,
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
        "base_sha256 string, spans string",
    )
