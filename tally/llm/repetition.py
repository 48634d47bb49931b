"""Rules that reject low-quality documents, chiefly those that repeat themselves.

Repetition is measured with a suffix array over the words of a document. Where neighbouring
suffixes share a long prefix, the words of that prefix stand in the document at least twice; the
intervals of the longest common prefixes give every maximal repeated passage. The rule limits the
share of the words inside such passages and the length of the longest one.

Many documents share one numpy suffix array, built by prefix doubling: suffixes are grouped by
their first word, then by their first 2, 4, 8, ... words, and a suffix leaves the work as soon as
no other suffix of its document starts alike, so ordinary prose is settled after a few steps.

Words are separated by spaces and ASCII control white space. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tally.llm.batches import map_columns
from tally.session import ship_package
from tally.sources.tables import read_table

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

#: A document needs this many words, and at most this share of them in repeated 8-word windows.
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30

#: Passages count as repeated from this many words on; the verdict limits their share of all words
#: and the longest one.
MIN_PASSAGE = 4
MAX_COVERED = 0.4
MAX_PASSAGE = 100

#: Words per suffix array; a longer document gets an array of its own.
WORDS_AT_ONCE = 100_000


def repeated_prefixes(words: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """For each position, how many words from there on also stand elsewhere in its document.

    ``words`` are word numbers, ``documents`` the ascending number of each word's document. The
    result is the longest common prefix of the suffix at that position and its neighbours in the
    suffix array; it never reaches past the end of the document.
    """
    count = len(words)
    shared = np.zeros(count, dtype=np.int64)
    if not count:
        return shared
    ends = np.searchsorted(documents, documents, side="right")
    place = np.arange(count)
    # rank: where the group of suffixes that start alike begins in the suffix array
    key = documents.astype(np.int64) * (int(words.max()) + 1) + words
    order = np.argsort(key, kind="stable")
    rank = np.empty(count, dtype=np.int64)
    rank[order] = _group_starts(key[order])
    array = order
    levels = [(1, rank.copy())]
    size = 1
    active = _with_company(order, rank)
    while len(active):
        after = active + size
        following = np.where(after < ends[active], rank[np.minimum(after, count - 1)], -1)
        order = np.lexsort((following, rank[active]))
        active, following = active[order], following[order]
        old = rank[active]
        array[_slots(old)] = active
        changed = np.r_[True, (old[1:] != old[:-1]) | (following[1:] != following[:-1])]
        first = np.maximum.accumulate(np.where(changed, np.arange(len(active)), 0))
        rank[active] = _slots(old)[first]
        size *= 2
        levels.append((size, rank.copy()))
        active = _with_company(active, rank)
    # common prefixes of neighbours, from the longest power of two down
    left, right = array[:-1].copy(), array[1:].copy()
    alike = np.flatnonzero(levels[0][1][left] == levels[0][1][right])
    left, right = left[alike], right[alike]
    common = np.zeros(len(alike), dtype=np.int64)
    for size, level in reversed(levels):
        a, b = left + common, right + common
        inside = (a + size <= ends[left]) & (b + size <= ends[right])
        a, b = np.minimum(a, count - 1), np.minimum(b, count - 1)
        common += size * (inside & (level[a] == level[b]))
    np.maximum.at(shared, left, common)
    np.maximum.at(shared, right, common)
    return np.minimum(shared, ends - place)


def _group_starts(ordered: np.ndarray) -> np.ndarray:
    first = np.r_[True, ordered[1:] != ordered[:-1]]
    return np.maximum.accumulate(np.where(first, np.arange(len(ordered)), 0))


def _slots(ranks: np.ndarray) -> np.ndarray:
    """Places in the suffix array of suffixes that are listed by ascending group."""
    return ranks + np.arange(len(ranks)) - _group_starts(ranks)


def _with_company(ordered: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Those of the suffixes, listed by rank, whose group has another member."""
    ranks = rank[ordered]
    same = ranks[1:] == ranks[:-1]
    return ordered[np.r_[same, False] | np.r_[False, same]]


def _covered(lengths: np.ndarray) -> np.ndarray:
    """Which positions lie in a span that starts at some i and is ``lengths[i]`` long."""
    place = np.arange(len(lengths))
    return np.maximum.accumulate(place + lengths) > place


def _arrays(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word numbers and document numbers of runs of texts with bounded numbers of words."""
    numbers: dict[bytes, int] = {}
    words: list[int] = []
    counts: list[int] = []
    first = 0
    for i, text in enumerate(texts):
        own = text.encode("utf-8", "surrogatepass").split() if text else []
        if words and len(words) + len(own) > WORDS_AT_ONCE:
            yield first, i, np.array(words), np.repeat(np.arange(len(counts)), counts)
            numbers, words, counts, first = {}, [], [], i
        words += [numbers.setdefault(word, len(numbers)) for word in own]
        counts.append(len(own))
    yield first, len(texts), np.array(words, dtype=np.int64), np.repeat(
        np.arange(len(counts)), counts
    )


def repetition(texts: list[str | None]) -> dict[str, np.ndarray]:
    """Per text: number of words, words in repeated windows, words in repeated passages, and the
    longest repeated passage."""
    names = ("n_words", "n_repeat_words", "n_passage_words", "longest_passage")
    made: dict[str, list[np.ndarray]] = {name: [] for name in names}
    for first, last, words, documents in _arrays(texts):
        shared = repeated_prefixes(words, documents)
        inside = [
            _covered(np.where(shared >= least, shared, 0))
            for least in (WINDOW, MIN_PASSAGE)
        ]
        size = last - first
        longest = np.zeros(size, dtype=np.int64)
        np.maximum.at(longest, documents, shared)
        made["n_words"].append(np.bincount(documents, minlength=size))
        for name, where in zip(names[1:3], inside, strict=True):
            made[name].append(np.bincount(documents[where], minlength=size))
        made["longest_passage"].append(longest)
    return {name: np.concatenate(parts) for name, parts in made.items()}


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def measure(texts: list[str | None]) -> dict[str, np.ndarray]:
    """All measures and the two verdicts of each text."""
    made = repetition(texts)
    whole = [text or "" for text in texts]
    made["word_chars"] = np.array([len(t) - sum(map(t.count, WHITE_SPACE)) for t in whole], "int64")
    made["n_symbols"] = np.array([sum(map(t.count, SYMBOLS)) for t in whole], "int64")
    made["n_dup_lines"] = np.array([_repeated_lines(t) for t in whole], "int64")
    words = made["n_words"]
    made["base_failed"] = (words < MIN_WORDS) | (
        100 * made["n_repeat_words"] > MAX_REPEATED_PERCENT * words
    )
    made["kept"] = ~made["base_failed"] & (
        (made["n_passage_words"] <= MAX_COVERED * words) & (made["longest_passage"] <= MAX_PASSAGE)
    )
    return made


def keep_unrepetitive(rows: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose ``text`` passes all rules, with their columns unchanged."""
    ship_package(rows.sparkSession)
    place = rows.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(measure(batch.column(place).to_pylist())["kept"]))

    return rows.mapInArrow(run, rows.schema)


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdicts of every document."""
    return map_columns(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        lambda doc_ids, texts: {"doc_id": doc_ids} | measure(texts),
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, n_passage_words bigint, "
        "longest_passage bigint",
    )
