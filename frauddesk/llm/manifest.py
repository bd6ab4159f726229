"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row that it belongs to it.

The rows of each source are the leaves of a tree with 16 children to a node, and the roots of all sources
are the leaves of one more tree. A tree is stored as aligned blocks of at most four levels, one row of a table each.
Inside a block, nodes lie in van Emde Boas order: the tree is cut at half its height, the top part comes first, then the
parts below from left to right, each laid out in the same way. A node's address follows from its level
and its place alone, so building a block and looking up siblings need no pointers. The roots of the blocks
are the leaves of the next blocks above, until one is left.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frauddesk.llm.ordering import numbered
from frauddesk.plans.storage import new_run_folder

#: Children of a node, levels of a block and leaves that a block of that many levels has.
ARITY = 16
LEVELS = 4
LEAVES = ARITY ** (LEVELS - 1)
#: Bytes of a digest.
_WIDTH = 32
_BLOCKS = "tree string, block long, place long, total long, digest string, nodes binary"
_STEPS = "array<struct<before:string,after:string>>"


@cache
def addresses(levels: int) -> list[np.ndarray]:
    """Where the nodes of a full tree are stored in van Emde Boas order: one array for each level, root first."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top, below = addresses(levels // 2), addresses(levels - levels // 2)
    first = sum(map(len, top)) + np.arange(len(top[-1]) * ARITY) * sum(map(len, below))
    return top + [(first[:, None] + level).ravel() for level in below]


def levels_of(leaves: int, total: int) -> int:
    """Levels of a block: all of them if its tree has other blocks, else as many as its leaves need."""
    levels = 1
    while levels < LEVELS and (total > LEAVES or ARITY ** (levels - 1) < leaves):
        levels += 1
    return levels


def _combined(digests: np.ndarray) -> bytes:
    return hashlib.sha256(digests.tobytes().hex().encode()).digest()


def build_block(leaves: np.ndarray, total: int) -> np.ndarray:
    """Stored nodes of a block from its leaves' digests; what lies beyond the last node is cut off."""
    where, count = addresses(levels_of(len(leaves), total)), len(leaves)
    nodes, end = np.zeros((sum(map(len, where)), _WIDTH), np.uint8), 0
    nodes[where[-1][:count]] = leaves
    for level in range(len(where) - 1, -1, -1):
        end = max(end, int(where[level][:count].max()) + 1)
        if level:
            runs = range(0, count, ARITY)
            for parent, first in enumerate(runs):
                children = nodes[where[level][first : min(first + ARITY, count)]]
                nodes[where[level - 1][parent]] = np.frombuffer(_combined(children), np.uint8)
            count = len(runs)
    return nodes[:end]


def siblings(nodes: np.ndarray, count: int, total: int) -> list[list[tuple[str, str]]]:
    """For each leaf of a block, the siblings before and after it and after each node above it, as hex text."""
    where = addresses(levels_of(count, total))
    counts = [count]
    while len(counts) < len(where):
        counts.append(-(-counts[-1] // ARITY))
    paths: list[list[tuple[str, str]]] = [[]]
    for level, members in zip(range(1, len(where)), counts[-2::-1]):
        below = []
        for parent, path in enumerate(paths):
            first = parent * ARITY
            run = nodes[where[level][first : min(first + ARITY, members)]].tobytes().hex()
            cuts = range(0, len(run), 2 * _WIDTH)
            below += [[(run[:cut], run[cut + 2 * _WIDTH :]), *path] for cut in cuts]
        paths = below
    return paths


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(column.to_pylist())), np.uint8).reshape(-1, _WIDTH)


def _build(members: pa.Table) -> pa.Table:
    members = members.sort_by("place")
    tree, block, total = members["tree"][0].as_py(), members["block"][0].as_py(), members["total"][0].as_py()
    nodes = build_block(_digests(members["digest"]), total)
    row = {"tree": tree, "block": block, "place": block, "total": -(-total // LEAVES), "digest": nodes[0].tobytes().hex(), "nodes": nodes.tobytes()}
    return pa.Table.from_pylist([row], pa.schema([("tree", pa.string()), ("block", pa.int64()), ("place", pa.int64()), ("total", pa.int64()), ("digest", pa.string()), ("nodes", pa.binary())]))


def _in_blocks(members: DataFrame) -> DataFrame:
    return members.withColumn("block", F.floor(F.col("place") / F.lit(LEAVES)).cast("long"))


def tree_blocks(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of the trees over ``leaves`` (tree, place, total, digest), lowest first; the last have one block a tree.

    Each list entry is a written table: the block's number in its tree, its root's ``digest``, its ``nodes``,
    and ``place`` and ``total`` of the root among the leaves of the blocks above.
    """
    tiers: list[DataFrame] = []
    while True:
        folder = new_run_folder(leaves.sparkSession, "manifest")
        members = _in_blocks(leaves.select("tree", "place", "total", "digest"))
        members.groupBy("tree", "block").applyInArrow(_build, _BLOCKS).write.parquet(folder)
        leaves = leaves.sparkSession.read.parquet(folder)
        tiers.append(leaves)
        if not leaves.where("total > 1").head(1):
            return tiers


def _prove(members: pa.Table, blocks: pa.Table) -> pa.Table:
    members = members.sort_by("place")
    nodes = np.frombuffer(blocks["nodes"][0].as_py(), np.uint8).reshape(-1, _WIDTH)
    above = [(step["before"], step["after"]) for step in blocks["steps"][0].as_py()]
    paths = siblings(nodes, len(members), members["total"][0].as_py())
    sides = [[step[side] for path in paths for step in (*path, *above)] for side in (0, 1)]
    ends = np.arange(len(paths) + 1, dtype=np.int32) * (len(paths[0]) + len(above))
    steps = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(side, pa.string()) for side in sides], ["before", "after"]))
    subroot = pa.repeat(blocks["subroot"][0], len(members))
    return members.drop_columns(["block"]).append_column("steps", steps).append_column("subroot", subroot)


def with_steps(members: DataFrame, tiers: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """Add ``steps`` to the leaves of some trees, what to put before and after a digest at each level up to the root,
    and ``subroot``, the root of their tree.

    ``above`` (tree, steps) continues the way from the root of each tree.
    """
    for level in range(len(tiers) - 1, -1, -1):
        blocks, top = tiers[level], level == len(tiers) - 1
        blocks = blocks.select("tree", "block", "nodes", *([F.col("digest").alias("subroot")] if top else []))
        if above is None:
            blocks = blocks.withColumn("steps", F.array().cast(_STEPS))
        else:
            blocks = blocks.join(above, ["tree"] if top else ["tree", "block"])
        leaves = _in_blocks(members if level == 0 else tiers[level - 1].select("tree", "place", "total"))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema if f.name != "block")
        pairs = leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
        proved = pairs.applyInArrow(_prove, f"{schema}, steps {_STEPS}, subroot string")
        above = proved.select("tree", F.col("place").alias("block"), "steps", "subroot")
    return proved


def sized(value: Column) -> Column:
    """A value as text after its UTF-8 length and a colon; ``-`` if NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length, so that no two different rows join to the same text."""
    return F.sha2(F.concat(*map(sized, values)).cast("binary"), 256)


@dataclass(frozen=True)
class Manifest:
    """The written trees of a dataset: its rows with their places, and the blocks of the source trees and of the
    tree over the sources."""

    rows: DataFrame
    sources: DataFrame
    row_tiers: list[DataFrame]
    source_tiers: list[DataFrame]

    @property
    def root(self) -> str | None:
        """Digest of the whole dataset; None when it has no rows."""
        top = self.source_tiers[-1].select("digest").head(1)
        return top[0][0] if top else None


def build_manifest(rows: DataFrame) -> Manifest:
    """Build the trees over ``rows``: columns source, doc_id and digest, and any others, which are kept.

    Within a source, rows are ordered by doc_id, missing ones first, and rows of one doc_id by digest. Sources are
    ordered by their UTF-8 bytes, a missing one first and apart from an empty name. Only the number of trees left to
    finish reaches the driver.
    """
    tree = F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col("source")))
    own = [c for c in rows.columns if c != "source"]
    leaves = numbered(rows.select(tree.alias("tree"), *own), [F.col("doc_id").asc_nulls_first(), F.col("digest")], "tree")
    row_tiers = tree_blocks(leaves)
    roots = row_tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = numbered(roots, [F.col("source")], "tree")
    return Manifest(leaves, sources, row_tiers, tree_blocks(sources))


def prove_rows(manifest: Manifest) -> DataFrame:
    """Proof of every row: its columns, the root of its source as ``subroot``, the ``root`` of all, and ``steps``."""
    sources = with_steps(manifest.sources, manifest.source_tiers)
    proved = with_steps(manifest.rows, manifest.row_tiers, sources.select(F.col("source").alias("tree"), "steps"))
    return proved.drop("tree", "place", "total").withColumn("root", F.lit(manifest.root).cast("string"))


def folded(digest: Column, steps: Column) -> Column:
    """The root that follows from a row's digest and its steps; it equals the manifest's only for an unchanged row."""
    return F.aggregate(steps, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]).cast("binary"), 256))
