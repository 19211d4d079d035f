"""Pattern operators against a direct Python matcher on random events."""

import random

import pytest
from pyspark.sql import functions as F

from ripple.operators.patterns import next_then_followed_by, one_or_more_within, times_greedy


def _events(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Few sources, coarse times (ties), some null scores and odd names.
        rows.append((i, rnd.choice([1, 1, 1, 2, 3]), rnd.choice(["a", "b", "c", "A", None]),
                     rnd.choice([None, 1.0, 3.0, 4.5, 5.0, 7.0, 2.0]), rnd.randrange(0, 40) * 500))
    return rows


def _by_source(rows, order):
    out = {}
    for r in sorted(rows, key=order):
        out.setdefault(r[1], []).append(r)
    return out


def _ge(score, bound):
    return score is not None and score >= bound


def brute_one_or_more(rows, within, max_repeat, order):
    found = set()
    for evs in _by_source(rows, order).values():
        for i, s in enumerate(evs):
            if s[2] != "a" or i + 1 >= len(evs) or not _ge(evs[i + 1][3], 3):
                continue
            reps = [j for j in range(i + 1, len(evs)) if _ge(evs[j][3], 3)]
            for k in range(1, len(reps) + 1):
                if max_repeat and k > max_repeat:
                    break
                last = reps[k - 1]
                end = next((j for j in range(last + 1, len(evs)) if _ge(evs[j][3], 5)), None)
                if end is None:
                    continue
                if within is not None and evs[end][4] - s[4] >= within:
                    continue
                found.add((s[1], s[0], tuple(evs[j][0] for j in reps[:k]), evs[end][0]))
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_one_or_more_within_matches_brute_force(spark, seed):
    rows = _events(seed)
    df = spark.createDataFrame(rows, "event_id long, source_id int, name string, score double, "
                                     "time_ms long")
    got = one_or_more_within(df, ["source_id"], "time_ms", "event_id", F.col("name") == "a",
                             F.col("score") >= 3, F.col("score") >= 5, within_ms=3000)
    got = {(r.source_id, r.start_id, tuple(r.middle_ids), r.end_id) for r in got.collect()}
    assert got == brute_one_or_more(rows, 3000, None, lambda r: (r[4], r[0]))


@pytest.mark.parametrize("seed", [4, 5])
def test_next_followed_by_matches_brute_force(spark, seed):
    rows = _events(seed)
    df = spark.createDataFrame(rows, "event_id long, source_id int, name string, score double, "
                                     "time_ms long")
    got = next_then_followed_by(df, ["source_id"], ["time_ms", "event_id"], "event_id",
                                F.col("name") == "a", F.col("score") >= 3, F.col("score") >= 5)
    got = {(r.source_id, r.start_id, r.middle_id, r.end_id) for r in got.collect()}
    want = {(s, b, m[0], e) for (s, b, m, e) in
            brute_one_or_more(rows, None, 1, lambda r: (r[4], r[0]))}
    assert got == want


@pytest.mark.parametrize("seed", [6, 7])
def test_times_greedy_keeps_longest(spark, seed):
    rows = _events(seed)
    df = spark.createDataFrame(rows, "event_id long, source_id int, name string, score double, "
                                     "time_ms long")
    got = times_greedy(df, ["source_id"], ["event_id"], "time_ms", "event_id",
                       F.col("name") == "a", F.col("score") >= 3, F.col("score") >= 5, 3)
    got = {(r.source_id, r.start_id, tuple(r.middle_ids), r.end_id) for r in got.collect()}
    every = brute_one_or_more(rows, None, 3, lambda r: r[0])
    best = {}
    for s, b, mids, e in every:
        if (s, b) not in best or len(mids) > len(best[(s, b)][0]):
            best[(s, b)] = (mids, e)
    assert got == {(s, b, m, e) for (s, b), (m, e) in best.items()}
