"""The manifest against trees built node by node with hashlib; all rows are made up for the tests."""

import hashlib

import pytest

from ripple.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]
SHAPE = "doc_id long, lang string, text string, digest string, place int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def levels(nodes, fanout):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][k:k + fanout]) for k in range(0, len(out[-1]), fanout)])
    return out


def expected(rows, changed, fanout):
    """What ``verify`` returns, for rows with unique ids."""
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    members = [sorted(r for r in rows if r[1] == lang) for lang in langs]
    trees = [levels([leaf(r) for r in own], fanout) for own in members]
    top = levels([t[-1][0] for t in trees], fanout)
    out = {}
    for k, own in enumerate(members):
        for place, row in enumerate(own):
            now, siblings = leaf(changed.get(row[0], row)), []
            for tree, here in ((trees[k], place), (top, k)):
                for level in tree[:-1]:
                    first = here // fanout * fanout
                    left, right = level[first:here], level[here + 1:first + fanout]
                    siblings += left + right
                    now, here = digest(*left, now, *right), here // fanout
            out[row[0]] = (trees[k][0][place], trees[k][-1][0], top[-1][0], digest(*siblings), now, now == top[-1][0])
    return out


@pytest.mark.parametrize("fanout, block", [(2, 4096), (2, 4), (3, 9)])
def test_every_digest_equals_a_plain_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK_NODES", block)
    rows = [(k * k, ["en", "fr", None][k % 3] if k else "ä", f"text {k}" if k % 5 else [None, ""][k % 2], None, 1) for k in range(40)]
    changed = {k * k: (k * k, rows[k][1], "changed", None, 1) for k in range(0, 40, 7)}
    now = spark.createDataFrame([changed.get(r[0], r) for r in rows], SHAPE)
    built = manifest.build(spark.createDataFrame(rows, SHAPE).repartition(5), COLUMNS, fanout=fanout)
    found = {r[0]: tuple(r)[1:] for r in manifest.verify(built, now).collect()}
    assert found == expected(rows, changed, fanout)
    assert sum(not r[-1] for r in found.values()) == len(changed)


def test_unknown_repeated_and_missing_rows(spark):
    rows = [(1, "en", "a", None, 1), (1, "en", "a", None, 1), (1, "en", "b", None, 1), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SHAPE)
    built = manifest.build(docs, COLUMNS)
    assert [r.verified for r in manifest.verify(built, docs).collect()] == [True] * 4
    moved = spark.createDataFrame([(1, "fr", "a", None, 1), (2, "en", "a", None, 1), (1, "en", "a", None, 1)], SHAPE)
    found = {(r.doc_id, r.leaf is None): r.verified for r in manifest.verify(built, moved).collect()}
    assert found == {(1, True): False, (2, True): False, (1, False): True}


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(7, None, None, None, 1)], SHAPE)
    row = manifest.verify(manifest.build(one, COLUMNS), one).first()
    assert row.leaf == row.subroot == row.root == digest("1:7--") and row.proof_sha256 == digest() and row.verified
    assert manifest.verify(manifest.build(one.limit(0), COLUMNS), one.limit(0)).isEmpty()
