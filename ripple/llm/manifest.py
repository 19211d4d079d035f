"""Merkle manifest of a dataset: one root digest, and a check of every row against it.

Every row is a leaf. Rows form one tree for each value of ``by`` (in the order
of their ids) and the roots of these trees form a last one. A parent hashes the
digests of up to ``fanout`` children in a row. It also keeps its hash state
before each child: to fold a changed child into the root, the state before it is
resumed with the new digest and the siblings to its right, and those to its left
are never hashed again.

A tree is built in blocks of at most 4,096 nodes, one row of a table each; the
tops of the blocks are the nodes of the next storey. So neither a task nor the
driver ever holds more than a block, and a manifest can be stored and used later.

Null values count as such. Rows with the same id are told apart by the order of
their digests. Ids must be numbers, dates or times. Columns that are not listed do
not count. An empty table has no root, and nothing to verify.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ripple.llm import sha256
from ripple.operators.ordered import Running, running
from ripple.session import ship_library, stage_table

BLOCK_NODES = 4096


def leaf_digest(columns: list[str]) -> Column:
    """Digest of a row: each value with its length in bytes, or ``-`` for null."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@dataclass
class Manifest:
    """The rows' digests with their places, and the blocks of the trees, lowest storey first."""

    leaves: DataFrame
    storeys: list[DataFrame]
    columns: list[str]
    key: str
    by: str
    fanout: int

    @property
    def block(self) -> int:
        return self.fanout ** int(np.log(BLOCK_NODES) / np.log(self.fanout) + 1e-9)


def _parents(nodes: np.ndarray, fanout: int) -> tuple[np.ndarray, np.ndarray]:
    """The parents of a level (8, n) and their hash states before each child (fanout, 8, parents)."""
    n = nodes.shape[1]
    blocks = sha256.as_block(nodes)
    first = np.arange(0, n, fanout)
    state = np.repeat(sha256.START, len(first), axis=1)
    before = np.empty((fanout, 8, len(first)), np.uint32)
    for slot in range(fanout):
        before[slot] = state
        there = first + slot < n
        state[:, there] = sha256.update(state[:, there], blocks[:, first[there] + slot])
    return sha256.finish(state, np.minimum(fanout, n - first)), before


def _fold(claim: np.ndarray, proof: tuple[np.ndarray, np.ndarray], slot: np.ndarray, count: np.ndarray,
          before: np.ndarray, children: list[np.ndarray]) -> np.ndarray:
    """Digests of parents in which the child at ``slot`` is replaced by ``claim``.

    ``proof`` is the state of a hash over all siblings and its length; both are brought forward.
    """
    state = sha256.update(before, sha256.as_block(claim))
    for k, child in enumerate(children):
        others = np.flatnonzero((k != slot) & (k < count))
        blocks = sha256.as_block(child[:, others])
        proof[0][:, others] = sha256.update(proof[0][:, others], blocks)
        proof[1][others] += 1
        right = k > slot[others]
        state[:, others[right]] = sha256.update(state[:, others[right]], blocks[:, right])
    return sha256.finish(state, count)


def _levels(kept: bytes, nodes: int, steps: int, fanout: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The levels below the top of a stored block: their nodes, and the states of their parents."""
    words = np.frombuffer(kept, np.uint32)
    for _ in range(steps):
        parents = -(-nodes // fanout)
        level, states, words = np.split(words, [8 * nodes, 8 * nodes + 8 * fanout * parents])
        yield level.reshape(8, nodes), states.reshape(fanout, 8, parents)
        nodes = parents


def _storey(nodes: DataFrame, block: int, fanout: int) -> DataFrame:
    """Blocks over nodes (tree, place, size of the tree, digest, below): each with its top and all its hash states."""
    packed = nodes.groupBy("tree", "size", F.expr(f"place div {block}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "below"))).alias("nodes"))
    packed = packed.select("tree", "block", "size", F.col("nodes.digest").alias("nodes"), F.col("nodes.below").alias("below"))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops, steps, kept = [], [], []
            for size, digests in zip(batch.column("size").to_pylist(), batch.column("nodes").to_pylist()):
                level, parts, width = sha256.from_text(digests), [], 1
                while size > 1 and width < block:
                    parents, before = _parents(level, fanout)
                    parts += [level.tobytes(), before.tobytes()]
                    level, size, width = parents, -(-size // fanout), width * fanout
                tops += sha256.to_text(level)
                steps.append(len(parts) // 2)
                kept.append(b"".join(parts))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(tops, pa.string()), pa.array(steps, pa.int32()), pa.array(kept, pa.binary())],
                [*batch.schema.names, "top", "steps", "kept"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in packed.schema)
    return stage_table(packed.mapInArrow(grow, f"{kinds}, top string, steps int, kept binary"), "manifest_storey")


def _storeys(nodes: DataFrame, block: int, fanout: int) -> list[DataFrame]:
    """Storeys over ``nodes`` up to the one in which each tree is a single block."""
    storeys = [_storey(nodes, block, fanout)]
    while (storeys[-1].agg(F.max("size")).first()[0] or 0) > block:
        below = storeys[-1]
        nodes = below.select("tree", F.col("block").alias("place"), F.expr(f"(size + {block - 1}) div {block}").alias("size"),
                             F.col("top").alias("digest"), F.struct("tree", "block").alias("below"))
        storeys.append(_storey(nodes, block, fanout))
    return storeys


def _rows(docs: DataFrame, columns: list[str], key: str, by: str) -> DataFrame:
    """Each row's digest, with its place among the rows of the same id."""
    rows = docs.select(F.struct(F.col(by).alias("by")).alias("tree"), F.col(key).alias("id"), leaf_digest(columns).alias("digest"))
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy("tree", "id").orderBy("digest")))


def build(docs: DataFrame, columns: list[str], key: str = "doc_id", by: str = "lang", fanout: int = 2) -> Manifest:
    """The manifest of ``docs``, stored in the shared work folder."""
    ship_library(docs.sparkSession)
    rows = stage_table(_rows(docs, columns, key, by), "manifest_rows")
    leaves = stage_table(running(rows, ["tree"], ["id", "nth"], [Running("place", "count", inclusive=False)],
                                 key_count="size"), "manifest_leaves")
    manifest = Manifest(leaves, [], columns, key, by, fanout)
    nowhere = F.lit(None).cast(f"struct<tree:{rows.schema['tree'].dataType.simpleString()},block:bigint>").alias("below")
    manifest.storeys += _storeys(leaves.select("tree", "place", "size", "digest", nowhere), manifest.block, fanout)
    # One row for each value of ``by``.
    tops = manifest.storeys[-1].select("tree", "top", F.struct("tree", "block").alias("below"))
    place = F.row_number().over(Window.orderBy("tree.by")).cast("long") - 1
    size = F.count(F.lit(1)).over(Window.partitionBy())
    single = F.lit(None).cast(rows.schema["tree"].dataType)
    manifest.storeys += _storeys(tops.select(single.alias("tree"), place.alias("place"), size.alias("size"),
                                             F.col("top").alias("digest"), "below"), manifest.block, fanout)
    return manifest


def _paths(manifest: Manifest) -> DataFrame:
    """For each block of leaves: how its top folds into the root, with the digests of its tree and of the root."""
    fanout = manifest.fanout
    spark = manifest.leaves.sparkSession
    tree = manifest.leaves.schema["tree"].dataType.simpleString()
    shape = f"tree {tree}, block bigint, path binary, subroot string, root string"
    top = manifest.storeys[-1]
    paths = top.select("tree", "block", F.lit(b"").alias("path"), F.lit(None).cast("string").alias("subroot"),
                       F.col("top").alias("root"))

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                place = np.arange(len(row["nodes"]))
                own = [[] for _ in place]
                for level, before in _levels(row["kept"], len(place), row["steps"], fanout):
                    for k, here in enumerate(place.tolist()):
                        parent, slot = divmod(here, fanout)
                        run = level[:, parent * fanout:(parent + 1) * fanout]
                        own[k].append(np.array([slot, run.shape[1]], np.uint32).tobytes() + before[slot, :, parent].tobytes()
                                      + np.ascontiguousarray(np.pad(run, ((0, 0), (0, fanout - run.shape[1]))).T).tobytes())
                    place = place // fanout
                yield pa.RecordBatch.from_pylist(
                    [{**below, "path": b"".join(parts) + row["path"], "subroot": row["subroot"] or node, "root": row["root"]}
                     for below, parts, node in zip(row["below"], own, row["nodes"])], out)

    out = to_arrow_schema(spark.createDataFrame([], shape).schema)
    for storey in manifest.storeys[:0:-1]:
        same = storey["block"].eqNullSafe(paths["block"]) & storey["tree"].eqNullSafe(paths["tree"])
        paths = storey.join(paths, same).select("nodes", "below", "steps", "kept", "path", "subroot", "root").mapInArrow(descend, shape)
    return paths


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check each row of ``docs`` against the manifest.

    Returns the key, ``leaf`` (the stored digest), ``subroot``, ``root``,
    ``proof_sha256`` (digest of the siblings on the way up), ``folded_root``
    (the root with the present row in the place of the stored one) and
    ``verified``. A row that the manifest does not know has nulls and is not verified.
    """
    ship_library(docs.sparkSession)
    fanout, block, key = manifest.fanout, manifest.block, manifest.key
    claims = _rows(docs, manifest.columns, key, manifest.by).withColumnRenamed("digest", "claim")
    # A struct equals another with the same nulls, so null ids and groups find each other.
    where = F.struct("tree", "id", "nth").alias("where")
    known = claims.select(where, "claim").join(
        manifest.leaves.select(where, "place", F.col("digest").alias("leaf")), "where", "left")
    packed = known.groupBy(F.col("where.tree").alias("tree"), F.expr(f"place div {block}").alias("block")).agg(
        F.collect_list(F.struct(F.col("where.id").alias("id"), "place", "leaf", "claim")).alias("rows"))
    lost = known.where("place is null").select(
        F.col("where.id").alias(key), *[F.lit(None).cast("string").alias(c) for c in _DIGESTS], F.lit(False).alias("verified"))
    blocks = manifest.storeys[0].select("tree", "block", "steps", "kept", F.size("nodes").alias("n"))
    joined = packed.join(blocks, ["tree", "block"]).join(_paths(manifest), ["tree", "block"])

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                rows = batch.column("rows")[k].values
                row = {c: batch.column(c)[k].as_py() for c in ("steps", "kept", "n", "path", "subroot", "root")}
                claim = sha256.from_text(rows.field("claim").to_pylist())
                place = rows.field("place").to_numpy() % block
                proof = np.repeat(sha256.START, len(rows), axis=1), np.zeros(len(rows), np.int64)
                for level, before in _levels(row["kept"], row["n"], row["steps"], fanout):
                    parent, slot = np.divmod(place, fanout)
                    count = np.minimum(fanout, level.shape[1] - parent * fanout)
                    children = [level[:, np.minimum(parent * fanout + j, level.shape[1] - 1)] for j in range(fanout)]
                    claim = _fold(claim, proof, slot, count, before[slot, :, parent].T, children)
                    place = parent
                for step in np.frombuffer(row["path"], np.uint32).reshape(-1, 10 + 8 * fanout):
                    slot, count = (np.full(len(rows), v, np.int64) for v in step[:2])
                    before, *children = (np.repeat(part[:, None], len(rows), axis=1) for part in step[2:].reshape(-1, 8))
                    claim = _fold(claim, proof, slot, count, before, children)
                folded = sha256.to_text(claim)
                same = [pa.array([row[c]] * len(rows), pa.string()) for c in ("subroot", "root")]
                yield pa.RecordBatch.from_arrays(
                    [rows.field("id"), rows.field("leaf"), *same, pa.array(sha256.to_text(sha256.finish(*proof))),
                     pa.array(folded), pa.array([f == row["root"] for f in folded])], [key, *_DIGESTS, "verified"])

    return joined.drop("tree", "block").mapInArrow(climb, lost.schema).unionByName(lost)


_DIGESTS = ("leaf", "subroot", "root", "proof_sha256", "folded_root")
