"""Find credentials in text with built-in SQL functions only.

Three fixed patterns report assignments (``password=...``), cloud access keys and long
hexadecimal strings. A further scan looks for unlabelled keys: over every candidate string it
slides a window, keeps the counts of the characters inside and their Shannon entropy up to date
as one character enters and one leaves, and reports the string when the most random window
reaches the threshold of the string's character class. Strings on the allow-list (words,
numbers, UUIDs, placeholders, runs of the alphabet) are never reported by that scan.

A null text counts as empty and has no spans. Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.tables import read_table

ASSIGNMENT = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGNED_LENGTH = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_STRING = r"[0-9a-f]{32,}"

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy_hex", "entropy_base64")

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Bits per character that the most random window must reach, by character class.
MIN_ENTROPY = {"entropy_hex": 2.9, "entropy_base64": 3.7}
#: What words, names in code and paths don't hold: a capital with a single small letter that make no
#: common word, three runs of capitals among small letters, or very many consonants in a row.
_UNLIKE_WORDS = (
    r"(?!Of|To|Is|By|In|On|At|As|Or|If|Id|Up|No|Do|My|We|Be|It|An|Go)[A-Z][a-z](?![a-z])"
    r"|(?<![A-Z])[A-Z]{2,}+[a-z]++[A-Z]{2,}+[a-z]++[A-Z]{2}"
    r"|(?>sch|ch|st|th|[b-df-hj-np-tv-xz]){6}|[B-DF-HJ-NP-TV-XZ]{7}"
)
ALLOWED = (
    rf"^(?!.*(?:{_UNLIKE_WORDS}))[^0-9]*$",  # words and paths without any digit
    r"^[^A-Za-z]*$",  # numbers, dates and rules
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"(?i)example|placeholder|changeme|xxxx|0123456789|1234567890|abcdefgh",
)

_SPAN = "array<struct<start:bigint,rank:int,stop:bigint,kind:string,value:string>>"


def _spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` that ``keep`` accepts, with their places.

    The text between the matches and the matches themselves alternate, so adding up their
    lengths gives every match's offset in one pass.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(found.alias("match"), between.alias("before"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        stop = start + F.length(pair["match"])
        span = F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            stop.alias("stop"),
            F.lit(kind).alias("kind"),
            pair["match"].alias("value"),
        )
        kept = F.lit(True) if keep is None else keep(pair["match"])
        return F.struct(
            F.coalesce(stop, state["at"]).alias("at"),
            F.when(pair["match"].isNotNull() & kept, F.concat(state["spans"], F.array(span)))
            .otherwise(state["spans"])
            .alias("spans"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.when(
        text.rlike(pattern), F.aggregate(pairs, start, step, lambda state: state["spans"])
    ).otherwise(F.array().cast(_SPAN))


def _is_assigned(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= ASSIGNED_LENGTH


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters of ``value``.

    ``value`` is ASCII. With ``c`` the counts inside the window, the entropy is
    ``log2(window) - sum(c * log2(c)) / window``; only two of the counts change per step.
    """
    weight = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)))
    codes = F.transform(F.split(value, ""), F.ascii)

    def step(state: Column, code: Column) -> Column:
        at, counts = state["at"], state["counts"]
        leaves = F.when(at >= window, F.get(state["codes"], at - window)).otherwise(F.lit(-1))
        entering, leaving = F.get(counts, code), F.get(counts, leaves)
        total = F.when(leaves == code, state["total"]).otherwise(
            state["total"]
            + F.get(weight, entering + 1)
            - F.get(weight, entering)
            + F.when(
                leaves >= 0, F.get(weight, leaving - 1) - F.get(weight, leaving)
            ).otherwise(F.lit(0.0))
        )
        return F.struct(
            (at + 1).alias("at"),
            state["codes"].alias("codes"),
            F.transform(
                counts,
                lambda c, i: c + (i == code).cast("int") - (i == leaves).cast("int"),
            ).alias("counts"),
            total.alias("total"),
            F.when(at + 1 >= window, F.least(state["least"], total))
            .otherwise(state["least"])
            .alias("least"),
        )

    start = F.struct(
        F.lit(0).alias("at"),
        codes.alias("codes"),
        F.array_repeat(F.lit(0), 128).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(float("inf")).alias("least"),
    )
    return F.aggregate(
        codes, start, step, lambda state: F.lit(math.log2(window)) - state["least"] / window
    )


def _random_strings(text: Column, known: Column, allowed: Sequence[str]) -> Column:
    """Candidates outside ``known`` spans whose peak entropy reaches their class's threshold."""

    def is_candidate(match: Column) -> Column:
        ok = F.lit(True)
        for pattern in allowed:
            ok = ok & ~match.rlike(pattern)
        return ok

    def is_random(span: Column) -> Column:
        least = F.when(
            span["value"].rlike("^[0-9a-fA-F]+$"), F.lit(MIN_ENTROPY["entropy_hex"])
        ).otherwise(F.lit(MIN_ENTROPY["entropy_base64"]))
        return peak_entropy(span["value"]) >= least

    def named(span: Column) -> Column:
        is_hex = span["value"].rlike("^[0-9a-fA-F]+$")
        kind = F.when(is_hex, F.lit("entropy_hex")).otherwise(F.lit("entropy_base64"))
        rank = F.when(is_hex, KINDS.index("entropy_hex")).otherwise(KINDS.index("entropy_base64"))
        return F.struct(
            span["start"].alias("start"),
            rank.alias("rank"),
            span["stop"].alias("stop"),
            kind.alias("kind"),
            span["value"].alias("value"),
        )

    free = F.filter(
        _spans(text, CANDIDATE, "entropy_base64", is_candidate),
        lambda s: ~F.exists(known, lambda k: (k["start"] < s["stop"]) & (s["start"] < k["stop"])),
    )
    return F.transform(F.filter(free, is_random), named)


def find_secrets(
    rows: DataFrame, text: str = "text", allowed: Sequence[str] = ALLOWED
) -> DataFrame:
    """Add ``secrets``: an array of (start, rank, stop, kind, value), ordered by start and kind.

    ``rank`` is the kind's place in ``KINDS``. All other columns stay as they are; a column
    already named ``secrets`` is replaced.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    known = F.concat(
        _spans(whole, ASSIGNMENT, "assign", _is_assigned),
        _spans(whole, ACCESS_KEY, "access"),
        _spans(whole, HEX_STRING, "hex"),
    )
    return rows.withColumn("secrets", known).withColumn(
        "secrets",
        F.array_sort(F.concat("secrets", _random_strings(whole, F.col("secrets"), allowed))),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ","
    )


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per fixed pattern, their digest, and all spans."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = F.col("secrets")
    base = F.filter(spans, lambda s: s["rank"] < 3)

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")

    return find_secrets(documents).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )
