"""The tokeniser's memory on texts that hardly repeat a word."""

import tracemalloc

import numpy as np

from ripple.llm import bpe


def test_many_new_words_need_little_memory():
    # Made-up words of random letters, each used once.
    draw = np.random.default_rng(3)
    letters = bytes(draw.integers(97, 123, 1_200_000, np.uint8)).decode()
    text = " ".join(letters[k:k + 8] for k in range(0, len(letters), 8))
    tokenizer = bpe.Tokenizer(bpe.tokenizer_path())
    tracemalloc.start()
    ids = tokenizer.encode([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tokenizer.decode(ids[0]) == text
    assert peak < 60 * len(text)  # bytes for each byte of text
