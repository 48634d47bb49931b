"""Tell the language of a text with error-correcting output codes.

Every language has a codeword, a row of +1 and -1. One binary classifier per bit weighs the byte
n-grams of a text for or against that bit; the language whose codeword loses least against all the
bits together wins. Wrong bits are outvoted, and a small lead over the runner-up marks the text as
ambiguous.

A classifier's weights are log ratios of n-gram frequencies between the languages on either side of
its bit. They follow from counts per language, which Spark sums over all labelled texts, so what
reaches the driver is one number per language and n-gram bucket.

Texts that are null or have no letter get the language ``und`` and the score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.batches import map_columns
from tally.llm.labels import is_held_out
from tally.session import ship_package
from tally.sources.tables import read_table

UNKNOWN = "und"
#: N-grams of 1 to 4 bytes fall into this many buckets, each order into buckets of its own.
BUCKETS = 1 << 14
ORDERS = (1, 2, 3, 4)
#: Codewords of up to this many languages have every possible bit, larger sets have random bits.
EXHAUSTIVE = 6
RANDOM_BITS = 63
#: How fast a bit's loss grows as the average weight of a text's n-grams turns against it.
SHARPNESS = 6.0
#: Lead over the runner-up, as a difference of scores, below which a text is ambiguous.
MIN_LEAD = 0.2

#: Lower-case ASCII letters stay, ASCII signs, digits and controls become spaces, and the bytes of
#: all other characters stay.
_LETTERS = bytes(
    ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(128)
) + bytes(range(128, 256))


def ngram_counts(text: str) -> np.ndarray:
    """How many n-grams of the whole text fall into each bucket."""
    data = b" %b " % b" ".join(text.encode("utf-8", "replace").translate(_LETTERS).split())
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    share = BUCKETS // len(ORDERS)
    window = codes
    for i, order in enumerate(ORDERS):
        if order > 1:
            window = (window[:-1] << 8) | codes[order - 1 :]
        mixed = (window * np.uint32(2654435761)) >> np.uint32(32 - share.bit_length() + 1)
        counts[i * share : (i + 1) * share] = np.bincount(mixed, minlength=share)
    return counts


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language, every column a different split into two sides."""
    if languages <= 1:
        return np.ones((languages, 1))
    if languages <= EXHAUSTIVE:
        splits = [(1, *rest) for rest in product((1, -1), repeat=languages - 1)][1:]
        return np.array(splits, dtype=float).T
    made = np.random.default_rng(0).choice((1.0, -1.0), (languages, RANDOM_BITS))
    return made[:, np.abs(made.sum(axis=0)) < languages]


class LanguageModel:
    """Codewords and one weighted n-gram classifier per bit."""

    def __init__(self, languages: list[str], counts: np.ndarray) -> None:
        self.languages = languages
        self.codes = codewords(len(languages))
        rates = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
        sides = [
            np.log(rates[bit > 0].mean(axis=0)) - np.log(rates[bit < 0].mean(axis=0))
            if (bit < 0).any()
            else np.zeros(BUCKETS)
            for bit in self.codes.T
        ]
        self.weights = np.array(sides, dtype=np.float32).T

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the runner-up comes close."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        counts = ngram_counts(text)
        margins = counts @ self.weights / max(1, counts.sum())
        # logistic loss of every bit of every codeword, weighted by how sure its classifier is
        sure = np.abs(margins) / max(1e-9, np.abs(margins).sum())
        losses = np.logaddexp(0, -SHARPNESS * self.codes * margins) @ sure
        chances = np.exp(SHARPNESS * (losses.min() - losses))
        chances /= chances.sum()
        best, *others = np.argsort(-chances, kind="stable")
        lead = chances[best] - (chances[others[0]] if others else 0)
        return self.languages[best], float(chances[best]), bool(lead < MIN_LEAD)


def fit_languages(rows: DataFrame) -> LanguageModel:
    """Learn from all rows of (text, lang) in which neither is null."""
    ship_package(rows.sparkSession)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[lang] = sums.get(lang, 0) + ngram_counts(text)
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * len(used), "bucket": used.astype("int32"), "n": counts[used]}
            )

    summed = (
        rows.select("text", "lang")
        .dropna()
        .mapInArrow(partial, "lang string, bucket int, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(summed["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, summed["lang"]), summed["bucket"]] = summed["n"]
    return LanguageModel(languages, counts)


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = spark.sparkContext.broadcast(
        fit_languages(documents.filter(~is_held_out()).select("text", "lang"))
    )

    def work(doc_ids: list, held_out: list[bool], texts: list[str | None]) -> dict:
        langs, scores, unsure = zip(*map(model.value.predict, texts), strict=True)
        return {"doc_id": doc_ids, "held_out": held_out, "lang_pred": langs, "score": scores,
                "ambiguous": unsure}

    return map_columns(
        documents.select("doc_id", is_held_out().alias("held_out"), "text"),
        work,
        "doc_id bigint, held_out boolean, lang_pred string, score double, ambiguous boolean",
    )
