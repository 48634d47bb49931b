"""The split of documents into those that models learn from and those held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for about a fifth of the documents, chosen by their id alone."""
    return F.crc32(F.col(f"`{doc_id}`").cast("string").cast("binary")) % FOLDS == 0
