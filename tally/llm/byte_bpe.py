"""Byte-level BPE with sentencepiece: the model is written directly from a rank file.

A sentencepiece model is a list of pieces with scores plus settings. Each token of the vocabulary
becomes a piece, spelled with one printable character per byte, and its score is its negative
rank, so the merge that sentencepiece prefers is the one of lowest rank. Normalisation is switched
off. Texts are split into pre-tokens first and each is encoded on its own; ids are ranks, and
decoding puts the bytes behind the ids together again.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterable, Mapping
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tally.llm.batches import map_columns
from tally.llm.vocabulary import SPLIT_PATTERN, read_ranks
from tally.sources.tables import read_table

#: One printable character for each byte: code points from 0x100 on, which no normaliser touches.
BYTE_CHARS = {byte: chr(0x100 + byte) for byte in range(256)}

#: Numbers of fields and values in the public definition of sentencepiece's model file.
MODEL_PIECES, MODEL_TRAINER, MODEL_NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
TYPE_NORMAL, TYPE_UNKNOWN = 1, 2
TRAINER_MODEL_TYPE, TRAINER_VOCAB_SIZE, TRAINER_UNK_ID = 3, 4, 40
TRAINER_BOS_ID, TRAINER_EOS_ID, TRAINER_PAD_ID = 41, 42, 43
BPE = 2
NORMALIZER_NAME, NORMALIZER_DUMMY_PREFIX = 1, 3
NORMALIZER_EXTRA_SPACES, NORMALIZER_ESCAPE = 4, 5


def _varint(value: int) -> bytes:
    value &= 2**64 - 1
    made = bytearray()
    while value > 127:
        made.append(value & 127 | 128)
        value >>= 7
    return bytes([*made, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field in protocol-buffer encoding: whole number, 32-bit float or bytes."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + array("f", [value]).tobytes()
    return _varint(number << 3) + _varint(value)



def _spell(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_CHARS)


#: Pieces that stand between pre-tokens and between words, so that many can be encoded at once:
#: no piece of the vocabulary contains them, so nothing merges across them.
BETWEEN_TOKENS, BETWEEN_WORDS = ",", ";"


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks, followed by the two separators
    and the unknown piece."""
    spelled = [""] * len(ranks)
    for token, rank in ranks.items():
        spelled[rank] = _spell(token)
    spelled += [BETWEEN_TOKENS, BETWEEN_WORDS]
    pieces = [
        _field(PIECE_TEXT, text.encode()) + _field(PIECE_SCORE, float(-rank))
        for rank, text in enumerate(spelled)
    ]
    unknown = _field(PIECE_TEXT, b"<unk>") + _field(PIECE_TYPE, TYPE_UNKNOWN)
    trainer = {
        TRAINER_MODEL_TYPE: BPE,
        TRAINER_VOCAB_SIZE: len(pieces) + 1,
        TRAINER_UNK_ID: len(pieces),
        TRAINER_BOS_ID: -1,
        TRAINER_EOS_ID: -1,
        TRAINER_PAD_ID: -1,
    }
    normalizer = {
        NORMALIZER_NAME: b"identity",
        NORMALIZER_DUMMY_PREFIX: 0,
        NORMALIZER_EXTRA_SPACES: 0,
        NORMALIZER_ESCAPE: 0,
    }
    return b"".join(
        [
            *(_field(MODEL_PIECES, piece) for piece in [*pieces, unknown]),
            _field(MODEL_TRAINER, b"".join(_field(n, v) for n, v in trainer.items())),
            _field(MODEL_NORMALIZER, b"".join(_field(n, v) for n, v in normalizer.items())),
        ]
    )


#: A single space between two characters that are no white space.
_WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
#: A space at either end of a text or next to other white space.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z|(?<=\s )|(?<=\A ))")

#: Words remembered per Python worker; a full cache starts again.
CACHED_WORDS = 800_000
#: Words encoded by one call of the model.
WORDS_AT_ONCE = 256


class ByteBpe:
    """Encodes texts to ranks and decodes them to bytes.

    A single space between two words always starts a new pre-token, whatever surrounds it, so a
    text is cut there and the ids of each word are remembered.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        self.names = [str(rank) for rank in range(len(ranks))]
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(ranks))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}
        spelled = list(map(_spell, self.tokens))
        if self.model.encode(spelled, num_threads=1) != [[rank] for rank in range(len(spelled))]:
            raise ValueError("merging by rank doesn't reach every token of this vocabulary")

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, all from one call of the model."""
        text = BETWEEN_WORDS.join(
            BETWEEN_TOKENS.join(_spell(t.encode("utf-8", "replace")) for t in self.split(word))
            for word in words
        )
        ids = np.array(self.model.encode(text), dtype="<u4")
        ids = ids[ids != len(self.tokens)]
        ends = 4 * np.flatnonzero(ids == len(self.tokens) + 1)
        data = ids.tobytes()
        bounds = zip([0, *(ends + 4).tolist()], [*ends.tolist(), len(data)], strict=True)
        return [data[start:stop] for start, stop in bounds]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        parts = [self._parts(text) for text in texts]
        known = self.known
        missing = [p for p in dict.fromkeys(chain.from_iterable(parts)) if p not in known]
        for i in range(0, len(missing), WORDS_AT_ONCE):
            words = missing[i : i + WORDS_AT_ONCE]
            known.update(zip(words, self._encode_words(words), strict=True))
        return [b"".join(map(known.__getitem__, own)) for own in parts]

    @staticmethod
    def _parts(text: str) -> list[str]:
        """Parts that can be encoded on their own; each but the first begins with its space."""
        if not text:
            return []
        if _LOOSE_SPACE.search(text):
            first, *words = _WORD_BREAK.split(text)
        else:
            first, *words = text.split(" ")
        return [first, *map(" ".__add__, words)]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _coder(folder: str | None) -> ByteBpe:
    """One coder per Python worker, kept with its cache from task to task."""
    return ByteBpe(read_ranks(folder))


def encode_texts(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """(doc_id, ids) of rows with the columns doc_id and text."""

    def work(doc_ids: list, texts: list[str | None]) -> dict:
        coder = _coder(folder)
        ids = coder.encode([text or "" for text in texts])
        return {"doc_id": doc_ids, "ids": [np.frombuffer(i, "<u4") for i in ids]}

    return map_columns(rows.select("doc_id", "text"), work, "doc_id bigint, ids array<int>")


def decode_ids(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """(doc_id, text) of rows with the columns doc_id and ids: the exact inverse of encoding."""

    def work(doc_ids: list, ids: list[list[int] | None]) -> dict:
        coder = _coder(folder)
        return {
            "doc_id": doc_ids,
            "text": [coder.decode(i or ()).decode("utf-8", "replace") for i in ids],
        }

    return map_columns(rows.select("doc_id", "ids"), work, "doc_id bigint, text string")


def run_tokenize_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""

    def work(doc_ids: list[int], texts: list[str | None]) -> dict:
        coder = _coder(None)
        made: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for encoded in coder.encode([text or "" for text in texts]):
            ids = array("I", encoded)
            listed = " ".join(map(coder.names.__getitem__, ids))
            made["n_tokens"].append(len(ids))
            made["ids_sha256"].append(hashlib.sha256(listed.encode()).hexdigest())
            made["decoded_sha256"].append(hashlib.sha256(coder.decode(ids)).hexdigest())
        return {"doc_id": doc_ids} | made

    return map_columns(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        work,
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
