"""Phrase mining against a plain count of all word sequences; all texts are made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest

from ripple.llm import phrases

SHAPE = "doc_id long, lang string, text string, phrase string, n int"


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    words = ["Alpha", "beta", "gamma", "é", "漢字", "a,b", "ÉÀ", "x-y", "z z", "AKA", "(c)"]
    texts = ["".join(pick.choice(words) + pick.choice(["  ", " ", "\t", ". ", "\n"] if pick.random() < 0.2 else [" "])
                     for _ in range(pick.randint(1, 60))) for _ in range(300)]
    odd = [None, "", " ", ".", "one", "a a a a a a a a", "New York City. new york city new york", "w " * 30000]
    return [(k, ["en", "fr", None, "und"][k % 4], text) for k, text in enumerate(texts + odd * 3)]


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [(10**12 + 7, 10**15 + 3, 10**12 + 9, 10**13 + 1), (1, 3, 1, 2), (123, 10**16, 124, 123)]
    rows = spark.createDataFrame(cases, "a long, total long, l long, r long")
    assert [s for s, in rows.select(phrases.cut_score()).collect()] == [1000 * a * n // (l * r) for a, n, l, r in cases]
