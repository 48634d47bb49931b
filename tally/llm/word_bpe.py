"""BPE with word ends, encoded by guessing tokens and checking the guess.

A word's tokens are first guessed by taking the longest token that fits, again and again. Merging
by rank gives the same tokens exactly if it would leave every two neighbours apart, so all pairs of
neighbours in a batch are checked together, by undoing the merges on both sides of each border from
the last to the first: no merge across the border may come before the merge that is being undone.
Only the words with a pair that fails are merged step by step.

The vocabulary is a tokenizer file of the ``tokenizers`` library. Its settings for normalising texts
and for finding words are applied with that library. Strings of special tokens within a text become
these tokens. A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tally.llm.batches import map_columns
from tally.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Stands for the end of a word within tokens; no character of a byte-mapped word equals it.
END = " "
#: Strings between white space and words remembered per Python worker; a full cache starts again.
CACHED = 300_000
#: Words of up to ``SHORT`` bytes are merged ``AT_ONCE`` together; longer ones one by one, in time
#: that grows with their length times its logarithm.
SHORT, AT_ONCE = 32, 4096

#: White space as the tokenizer files understand it: unlike ``str.split``, without the separators
#: U+001C to U+001F.
_PARTS = regex.compile(r"\S+").findall
_SEPARATORS = regex.compile("[\x1c-\x1f]").search


class WordBpe:
    """Encodes texts to ids and decodes ids to the tokens' names."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, added = settings["model"], settings["added_tokens"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or model["ignore_merges"]:
            raise ValueError(f"{path} holds no BPE vocabulary with word ends")
        library = Tokenizer.from_file(path)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        ids = model["vocab"]
        self.special = {token["content"]: token["id"] for token in added}
        self.find_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ).split if self.special else None
        self.names = {i: name for name, i in (ids | self.special).items()}
        self._read_merges(ids, model["merges"], model["end_of_word_suffix"])
        self.known_words: dict[str, bytes] = {}
        self.known_parts: dict[str, bytes] = {}

    def _read_merges(self, ids: dict[str, int], merges: list, suffix: str) -> None:
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in merges]
        made = [ids[left + right] for left, right in pairs]
        if len(set(made)) < len(made):
            raise ValueError("two merges make the same token")
        #: An id beyond the vocabulary, for places without a token.
        self.none = max(ids.values()) + 1
        size = self.none + 1
        #: Per token: the number of the merge that makes it (-1: none) and the two tokens merged.
        self.rank = np.full(size, -1)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.rank[made] = np.arange(len(made))
        self.left[made] = [ids[left] for left, _ in pairs]
        self.right[made] = [ids[right] for _, right in pairs]
        keys = self.left[made] * size + self.right[made]
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks, self.made = keys[order], order, np.array(made)
        self.merges = {(int(self.left[t]), int(self.right[t])): (rank, t)
                       for rank, t in enumerate(made)}

        merged = set(made)
        spelled = {i: name.removesuffix(suffix) + END if name.removesuffix(suffix) else name
                   for name, i in ids.items() if i not in merged and name.endswith(suffix)}
        spelled |= {i: name for name, i in ids.items() if i not in merged and i not in spelled}
        self.single = {text: i for i, text in spelled.items()}
        if {len(text.rstrip(END)) for text in self.single} != {1} or len(self.single) != 2 * 256:
            raise ValueError("the vocabulary must hold every byte, within and at the end of words")
        #: The tokens of each character, by code point: within a word and at its end.
        self.inner, self.last = np.full((2, 1 + max(map(ord, "".join(self.single)))), self.none)
        for text, i in self.single.items():
            (self.last if text.endswith(END) else self.inner)[ord(text[0])] = i
        for (left, right), (_, token) in self.merges.items():
            spelled[token] = spelled[left] + spelled[right]
        reached = self._reached()
        self.tokens = {text: i for i, text in spelled.items() if reached[i]}
        self.longest = max(map(len, self.tokens))

    def _reached(self) -> np.ndarray:
        """Whether merging by rank the characters of each token leads to that token."""
        reached, made = np.ones(len(self.rank), bool), self.made
        left, right = self.left[made], self.right[made]
        reached[made] = self.stay_apart(left, right, 2 * self.rank[made])
        while True:
            both = reached[made] & reached[left] & reached[right]
            if (both == reached[made]).all():
                return reached
            reached[made] = both

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of the merge of each pair, or the number of merges if there is none."""
        keys = left * len(self.rank) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], len(self.merges))

    def stay_apart(self, left: np.ndarray, right: np.ndarray,
                   until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging by rank never joins anything across the border of each pair of tokens.

        Moments are twice a merge's number, and one more for merges right of the border: equal
        merges are done from left to right.
        """
        apart = np.ones(len(left), bool)
        at = np.arange(len(left))
        until = np.full(len(left), 2 * len(self.merges)) if until is None else until
        while len(at):
            joined = 2 * self._pair_rank(left, right) < until
            apart[at[joined]] = False
            going = ~joined & ((self.rank[left] >= 0) | (self.rank[right] >= 0))
            at, left, right = at[going], left[going], right[going]
            undo_left = self.rank[left] > self.rank[right]
            until = np.where(undo_left, 2 * self.rank[left], 2 * self.rank[right] + 1)
            left, right = (np.where(undo_left, self.right[left], left),
                           np.where(undo_left, right, self.left[right]))
        return apart

    def guess(self, word: str) -> list[int]:
        """The longest tokens that fit, from left to right; the last one ends the word."""
        text, tokens, start = word + END, [], 0
        known, size = self.tokens, len(word) + 1
        while start < size:
            stop = min(size, start + self.longest)
            # a token up to the last character would leave the end of the word alone
            while stop == size - 1 or text[start:stop] not in known:
                stop -= 1
            tokens.append(known[text[start:stop]])
            start = stop
        return tokens

    def merge(self, word: str) -> list[int]:
        """Tokens by merging the pair of lowest rank, the leftmost of equal ones, until none is left."""
        tokens = [*map(self.single.__getitem__, word[:-1]), self.single[word[-1] + END]]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        merges = self.merges
        waiting = [(found[0], i, found[1])
                   for i, pair in enumerate(zip(tokens, tokens[1:], strict=False))
                   if (found := merges.get(pair))]
        heapq.heapify(waiting)
        while waiting:
            rank, i, token = heapq.heappop(waiting)
            j = after[i] if tokens[i] >= 0 else len(tokens)
            if j == len(tokens) or merges.get((tokens[i], tokens[j])) != (rank, token):
                continue
            tokens[i], tokens[j], after[i] = token, -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(tokens):
                    found = merges.get((tokens[k], tokens[after[k]]))
                    if found:
                        heapq.heappush(waiting, (found[0], k, found[1]))
        return [token for token in tokens if token >= 0]

    def merge_short(self, words: list[str]) -> list[list[int]]:
        """The same as ``merge`` for many words at once, all of them short: in every step each word
        merges its pair of lowest rank."""
        sizes = np.fromiter(map(len, words), np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        tokens = np.full((len(words), sizes.max() + 1), self.none)
        tokens[np.arange(tokens.shape[1]) < sizes[:, None]] = self.inner[letters]
        at = np.arange(len(words))
        tokens[at, sizes - 1] = self.last[letters[np.cumsum(sizes) - 1]]
        ranks = self._pair_rank(tokens[:, :-1], tokens[:, 1:])
        merged: list[list[int]] = [[]] * len(words)
        while len(at):
            lowest = ranks.argmin(1)
            rank = ranks[np.arange(len(at)), lowest]
            done = rank == len(self.merges)
            for i, row, size in zip(at[done].tolist(), tokens[done].tolist(),
                                    sizes[done].tolist(), strict=True):
                merged[i] = row[:size]
            at, tokens, ranks, sizes, lowest, rank = (
                kept[~done] for kept in (at, tokens, ranks, sizes - 1, lowest, rank))
            rows, place = np.arange(len(at)), np.arange(tokens.shape[1] - 1)
            # what stands right of the merged pair moves up by one place
            tokens[:, :-1] = np.where(place > lowest[:, None], tokens[:, 1:], tokens[:, :-1])
            ranks[:, :-1] = np.where(place[:-1] > lowest[:, None], ranks[:, 1:], ranks[:, :-1])
            tokens[:, -1], ranks[:, -1] = self.none, len(self.merges)
            tokens[rows, lowest] = self.made[rank]
            ranks[rows, lowest] = self._pair_rank(tokens[rows, lowest], tokens[rows, lowest + 1])
            before = lowest > 0
            rows, lowest = rows[before], lowest[before]
            ranks[rows, lowest - 1] = self._pair_rank(tokens[rows, lowest - 1], tokens[rows, lowest])
        return merged

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The tokens of each byte-mapped word."""
        guessed = list(map(self.guess, words))
        tokens = np.fromiter(chain.from_iterable(guessed), np.int64)
        owner = np.repeat(np.arange(len(words)), list(map(len, guessed)))
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        apart = self.stay_apart(tokens[inner], tokens[inner + 1])
        failed = np.unique(owner[inner[~apart]]).tolist()
        short = [i for i in failed if len(words[i]) <= SHORT]
        for start in range(0, len(short), AT_ONCE):
            own = short[start:start + AT_ONCE]
            for i, tokens in zip(own, self.merge_short([words[i] for i in own]), strict=True):
                guessed[i] = tokens
        for i in failed:
            if len(words[i]) > SHORT:
                guessed[i] = self.merge(words[i])
        return guessed

    def _words(self, part: str) -> list[str | int]:
        """The byte-mapped words of a string without white space, and special tokens as ids."""
        if self.find_special is None or not any(map(part.__contains__, self.special)):
            return [word for word, _ in self.split(self.normalize(part))]
        found: list[str | int] = []
        for i, piece in enumerate(self.find_special(part)):
            if i % 2:
                found.append(self.special[piece])
            elif piece:
                found += [word for word, _ in self.split(self.normalize(piece))]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        words, parts = self.known_words, self.known_parts
        if len(words) > CACHED or len(parts) > CACHED:
            words.clear()
            parts.clear()
        own = [_PARTS(text) if _SEPARATORS(text) else text.split() for text in texts]
        new = {part: self._words(part) for part in set(chain.from_iterable(own)) - parts.keys()}
        missing = [word for word in set(chain.from_iterable(new.values()))
                   if isinstance(word, str) and word not in words]
        if missing:
            for word, ids in zip(missing, self.encode_words(missing), strict=True):
                words[word] = np.array(ids, "<u4").tobytes()
        for part, found in new.items():
            parts[part] = b"".join(
                words[word] if isinstance(word, str) else np.uint32(word).tobytes()
                for word in found)
        return [b"".join(map(parts.__getitem__, each)) for each in own]

    def decode(self, ids: Iterable[int]) -> str:
        """The names of the tokens, parted by spaces, as the vocabulary defines no other decoder."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=1)
def _coder(folder: str | None) -> WordBpe:
    """One coder per Python worker, kept with its cache from task to task."""
    return WordBpe(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def encode_texts(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """(doc_id, ids) of rows with the columns doc_id and text.

    ``folder`` holds the tokenizer file and defaults to the one that TOKENIZER_DIR names.
    """

    def work(doc_ids: list, texts: list[str | None]) -> dict:
        ids = _coder(folder).encode([text or "" for text in texts])
        return {"doc_id": doc_ids, "ids": [np.frombuffer(i, "<i4") for i in ids]}

    return map_columns(rows.select("doc_id", "text"), work, "doc_id bigint, ids array<int>")


def decode_ids(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """(doc_id, text) of rows with the columns doc_id and ids."""

    def work(doc_ids: list, ids: list[list[int] | None]) -> dict:
        coder = _coder(folder)
        return {"doc_id": doc_ids, "text": [coder.decode(i or ()) for i in ids]}

    return map_columns(rows.select("doc_id", "ids"), work, "doc_id bigint, text string")


def run_word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""

    def work(doc_ids: list[int], texts: list[str | None]) -> dict:
        coder = _coder(None)
        made: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for ids in coder.encode([text or "" for text in texts]):
            decoded = coder.decode(np.frombuffer(ids, "<u4").tolist())
            made["n_tokens"].append(len(ids) // 4)
            made["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
            made["decoded_sha256"].append(hashlib.sha256(decoded.encode()).hexdigest())
        return {"doc_id": doc_ids} | made

    return map_columns(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        work,
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
