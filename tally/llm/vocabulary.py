"""Public byte-level BPE vocabularies, read from rank files."""

from __future__ import annotations

import base64
import os

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> dict[bytes, int]:
    """Byte strings and their ranks, which are also their ids, from a rank file.

    ``folder`` defaults to the one that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
