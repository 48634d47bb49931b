"""Tokenizers follow the JVM's String.split rules, on fixed cases and on random strings."""

import random
import re

from pyspark.sql import functions as F

from tally.functions.tokenize import tokens_nonword, tokens_space

CASES = [
    ("a b a", ["a", "b", "a"], ["a", "b", "a"]),
    (" a  b ", ["", "a", "", "b"], ["", "a", "", "b"]),
    ("", [""], [""]),
    ("   ", [], []),
    ("Hi, hi!", ["Hi,", "hi!"], ["Hi", "", "hi"]),
    ("café x_1", ["café", "x_1"], ["caf", "", "x_1"]),
    ("a\tb", ["a\tb"], ["a", "b"]),
    ("你好 a", ["你好", "a"], ["", "", "", "a"]),
    ("a \r", ["a", "\r"], ["a"]),
    ("\r", ["\r"], []),
]


def java_split(text, pattern):
    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _tokens(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    rows = df.select("i", tokens_space("v").alias("s"), tokens_nonword("v").alias("w")).collect()
    return {r.i: (r.s, r.w) for r in rows}


def test_fixed_cases(spark):
    got = _tokens(spark, [c[0] for c in CASES])
    for i, (_, space, nonword) in enumerate(CASES):
        assert got[i] == (space, nonword), CASES[i][0]


def test_random_strings_match_jvm_split_rules(spark):
    rng = random.Random(7)
    alphabet = [" ", " ", "a", "b", "Z", "_", "1", "\t", "\r", ",", "!", "é", "你", " "]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(800)]
    got = _tokens(spark, texts)
    for i, t in enumerate(texts):
        assert got[i][0] == java_split(t, " "), repr(t)
        assert got[i][1] == java_split(t, r"[^A-Za-z0-9_]"), repr(t)


def test_null_text_gives_null_and_drop_empty(spark):
    df = spark.createDataFrame([(None,), (" a  b",)], "v string")
    rows = df.select(tokens_space("v").alias("t"), tokens_space("v", drop_empty=True).alias("d")).collect()
    assert rows[0].t is None
    assert rows[1].t == ["", "a", "", "b"] and rows[1].d == ["a", "b"]


def test_tokenizers_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("a b",)], "v string").select(F.explode(tokens_space("v")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_generated_texts_match_jvm_split_rules(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from([" ", "a", "Z", "_", "9", "\t", "\r", ".", "é", "你", "�"])
    texts = st.lists(st.text(alphabet=alphabet, max_size=10), min_size=1, max_size=40)

    @settings(max_examples=8, deadline=None)
    @given(texts)
    def check(batch):
        got = _tokens(spark, batch)
        for i, t in enumerate(batch):
            assert got[i][0] == java_split(t, " ")
            assert got[i][1] == java_split(t, r"[^A-Za-z0-9_]")

    check()
