"""BPE with word ends against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tally.llm import word_bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def coder(path):
    return word_bpe.WordBpe(path)


def _ids(coder, texts):
    return [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode(texts)]


def _random_texts():
    """Made-up texts: mixed scripts, repeated letters, separators and special tokens."""
    random.seed(5)
    signs = [*"aabeinorst'sdt12 .!?\n", "é", "é", "中", "😀", "Σ", "İ", "\x1c", "\x85", "　",
             "<|endoftext|>", "<|", "the", "tion", "\x00"]
    return ["".join(random.choices(signs, k=random.randint(0, 25))) for _ in range(20_000)]


def test_ids_and_decoded_text_equal_the_library(path, coder):
    library = Tokenizer.from_file(path)
    texts = [*_random_texts(), "", " ", "a" * 3000, "Hello, World's it's 2024", "\U00010d50Ɤ"]
    expected = library.encode_batch(texts, add_special_tokens=False)
    for text, ids, other in zip(texts, _ids(coder, texts), expected, strict=True):
        assert ids == other.ids, text
        assert coder.decode(ids) == library.decode(other.ids, skip_special_tokens=False)


def test_stepwise_merging_equals_the_checked_guesses(coder):
    random.seed(6)
    words = ["".join(random.choices("aeinrst", k=random.randint(1, 12))) for _ in range(3000)]
    guessed = list(map(coder.guess, words))
    merged = list(map(coder.merge, words))
    assert coder.encode_words(words) == coder.merge_short(words) == merged
    assert 0 < sum(g != m for g, m in zip(guessed, merged, strict=True)) < len(words)


def test_a_pair_stays_apart_if_merging_both_together_gives_the_pair(coder):
    random.seed(7)
    inner = [t for t in coder.tokens if not t.endswith(word_bpe.END)]
    last = [t for t in coder.tokens if t.endswith(word_bpe.END)]
    pairs = [(random.choice(inner), random.choice(last)) for _ in range(5000)]
    left, right = (np.array([coder.tokens[p[i]] for p in pairs]) for i in (0, 1))
    expected = [coder.merge((a + b).rstrip(word_bpe.END)) == [coder.tokens[a], coder.tokens[b]]
                for a, b in pairs]
    assert coder.stay_apart(left, right).tolist() == expected
    assert len(set(expected)) == 2


def test_long_words_merge_in_good_time(path, coder):
    word = "ab" * 100_000 + "é" * 50_000
    library = Tokenizer.from_file(path)
    assert _ids(coder, [word]) == [library.encode(word, add_special_tokens=False).ids]


def test_encode_and_decode_tables(coder, odd, empty):
    rows = {(r.doc_id, r.text) for r in word_bpe.decode_ids(word_bpe.encode_texts(odd)).collect()}
    texts = [(r.doc_id, r.text or "") for r in odd.collect()]
    assert rows == {(doc_id, coder.decode(ids)) for (doc_id, _), ids in
                    zip(texts, _ids(coder, [text for _, text in texts]), strict=True)}
    assert word_bpe.encode_texts(empty).count() == 0
