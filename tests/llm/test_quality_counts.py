"""The counts behind the quality sample, against plain counting."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from ripple.llm import quality
from ripple.llm.batches import pieces


def test_log_ratios_equal_plain_counts(spark):
    # Made-up texts with null, empty and repeated ones.
    draw = np.random.default_rng(3)
    words = np.array([f"w{k}" for k in range(60)])
    texts = [" ".join(draw.choice(words[:20] if k % 4 == 0 else words, 40)) for k in range(200)] + [None, "", "w1 w1"]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts)] + [(None, "w1")], "doc_id long, text string")
    good = np.arange(0, 200, 4)
    found = quality.log_ratios(docs.repartition(3), good)
    raw, target = Counter(), Counter()
    for k, text in enumerate(texts):
        for piece in pieces(pa.array([text], pa.string())):
            own = quality.ngrams(piece)[0].tolist()
            raw.update(own)
            if k in good:
                target.update(own)
    share = target.total() / raw.total()
    plain = {n: np.log((target[n] + 1) / (raw[n] * share + 1)) + quality.MARGIN for n in raw}
    plain = {n: ratio for n, ratio in plain.items() if ratio < 0}
    assert plain and found.ngrams.tolist() == sorted(plain)
    assert np.allclose(found.values, [plain[n] for n in sorted(plain)], atol=1e-5)


def test_counts_of_a_large_task_need_little_memory():
    # Made-up texts of 2,000,000 different words, in the one task that counts them.
    texts = [" ".join(f"{k:x}" for k in range(at, at + 1000)) for at in range(0, 2_000_000, 1000)]
    batches = [pa.record_batch([pa.array(range(at, at + 100)), pa.array(texts[at:at + 100])], ["doc_id", "text"])
               for at in range(0, 2000, 100)]
    tracemalloc.start()
    total = sum(sum(found["size"].to_pylist()) for found in quality._count(np.arange(500), 5)(iter(batches)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total >= 4_000_000 and peak < 350e6


def test_tables_without_text_have_no_ratios(spark):
    for rows in ([], [(1, None), (2, "")]):
        assert not len(quality.log_ratios(spark.createDataFrame(rows, "doc_id long, text string"), np.array([1])).ngrams)
