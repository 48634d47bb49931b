"""From raw documents to packed training sequences.

Each stage works on everything that the stage before it kept. The documents that repeat themselves
go first, then exact copies and all but one of each group of near copies; personal data in the rest
is masked, and the texts are tokenised and packed. Between stages the documents are written to the
shared folder and read back, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.llm.components import stored
from tally.llm.exact_copies import drop_copies
from tally.llm.ngram_join import keep_one_per_component
from tally.llm.packing import pack_documents
from tally.llm.pii import mask_personal_data
from tally.llm.repetition import keep_unrepetitive
from tally.sources.tables import read_table


def reject_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_unrepetitive(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the largest doc_id."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that similarity links, the one with the smallest doc_id."""
    return keep_one_per_component(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with addresses, card and phone numbers masked."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece of every document and its place in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", reject_repetitive),
    ("exact dedup", remove_exact_copies),
    ("n-gram Jaccard join", remove_near_copies),
    ("PII", mask_private_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
