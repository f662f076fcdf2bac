"""Sign a table with a tree of hashes, and check single rows against its root.

Every row is a leaf. The leaves of each source, in order of their ids, are hashed three
by three until one node is left, and so are the sources' nodes. A row's proof holds the
other nodes on its way to the root.

Three to the power of seven neighbouring leaves form a block. A first pass reduces each
block to one node, and the few nodes of blocks form the outer tree. Then the leaves of
each block meet the outer nodes that their proofs need, and one function finishes the
proofs and folds them up to the root. So no task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators import numbered
from retailflow.session import stored

FAN_OUT = 3
BLOCK_LEVELS = 7
BLOCK_NODES = FAN_OUT**BLOCK_LEVELS


def row_digest(*fields: Column) -> Column:
    """Digest of a row's fields: each as its length in bytes, a colon and its value, or a dash if null."""
    texts = [field.cast("string") for field in fields]
    spelled = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*spelled).cast("binary"), 256)


def _hash(nodes: str) -> str:
    return sha256(nodes.encode()).hexdigest()


def _local_levels(nodes: pd.DataFrame) -> list[list[str]]:
    """The nodes of a block level by level; a tree of one block ends with its root, others after a fixed number of levels."""
    levels = [nodes["digest"].tolist()]
    alone = nodes["tree_nodes"].iloc[0] <= BLOCK_NODES
    while len(levels[-1]) > 1 if alone else len(levels) <= BLOCK_LEVELS:
        last = levels[-1]
        levels.append([_hash("".join(last[k : k + FAN_OUT])) for k in range(0, len(last), FAN_OUT)])
    return levels


def _reduce(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("position")
    tree, block, size = (int(nodes[c].iloc[0]) for c in ("tree", "block", "tree_nodes"))
    return pd.DataFrame({
        "tree": [tree], "position": [block], "tree_nodes": [-(-size // BLOCK_NODES)], "digest": [_local_levels(nodes)[-1][0]],
    })


def _siblings(levels: list[list[str]]) -> Iterator[list[str]]:
    """For each node of the lowest level, its siblings before and after it on every level below the last."""
    for node in range(len(levels[0])):
        path = []
        for level in levels[:-1]:
            start = node // FAN_OUT * FAN_OUT
            path += "".join(level[start:node]), "".join(level[node + 1 : start + FAN_OUT])
            node //= FAN_OUT
        yield path


def _fold(node: str, proof: list[str]) -> str:
    for before, after in zip(proof[::2], proof[1::2]):
        node = _hash(before + node + after)
    return node


def _finish(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of a block's nodes: their siblings within the block, then the outer nodes; and the root each node folds to."""
    nodes = nodes.sort_values("position")
    above = outer["proof"].iloc[0].tolist()
    proofs = [own + above for own in _siblings(_local_levels(nodes))]
    given = nodes["received"].where(nodes["received"].notna(), nodes["digest"])
    return pd.DataFrame({
        "tree": nodes["tree"], "position": nodes["position"], "id": nodes["id"], "digest": nodes["digest"], "proof": proofs,
        "subroot": outer["subroot"].iloc[0], "root": outer["root"].iloc[0], "folded_root": [_fold(*pair) for pair in zip(given, proofs)],
    })


_PROVED = "tree long, position long, id string, digest string, proof array<string>, subroot string, root string, folded_root string"


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / BLOCK_NODES))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes (tree, tree_nodes, position, digest), then those of their blocks and so on, until each tree has one."""
    levels = [_in_blocks(nodes)]
    while len(levels) == 1 or (levels[-1].agg(F.max("tree_nodes")).first()[0] or 1) > 1:
        up = levels[-1].groupBy("tree", "block").applyInPandas(_reduce, "tree long, position long, tree_nodes long, digest string")
        levels.append(_in_blocks(stored(up, "tree-nodes")))
    return levels


def _descend(levels: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Proofs for the nodes of the lowest level, from those (tree, position, proof, subroot, root) of the trees' last nodes."""
    for nodes in reversed(levels[:-1]):
        if "id" not in nodes.columns:
            nodes = nodes.withColumns({"id": F.lit(None).cast("string"), "received": F.lit(None).cast("string")})
        above = outer.select("tree", F.col("position").alias("block"), "proof", "subroot", "root").groupBy("tree", "block")
        outer = nodes.groupBy("tree", "block").cogroup(above).applyInPandas(_finish, _PROVED)
    return outer


def prove(rows: DataFrame) -> DataFrame:
    """Proofs for `rows` (doc_id, source, leaf, received): doc_id, leaf, subroot, root, proof, folded_root, verified.

    `leaf` is the digest of a row as signed, see `row_digest`, and `received` that of the
    copy to check; null stands for an unchanged copy. `proof` lists, from the leaf to the
    root, the siblings before and after each node. `verified` tells whether the received
    row leads to the root. A null source comes first and is a source of its own; rows
    without an id come first in theirs, and rows with the same id are put in order of
    their digests. A source of one row has its leaf as `subroot`. No rows give no rows.
    """
    leaves = rows.select(F.col("doc_id").cast("string").alias("id"), F.col("doc_id").cast("long").alias("order"), "source", F.col("leaf").alias("digest"), "received")
    leaves = numbered(stored(leaves, "leaves"), [F.col("order"), F.col("digest"), F.col("received")], "source")
    leaves = leaves.select("id", "received", "digest", "position", F.col("group_start").alias("tree"), F.col("group_rows").alias("tree_nodes"))
    sources = _climb(leaves)
    subroots = numbered(sources[-1].select(F.col("tree").alias("source_tree"), "digest"), [F.col("source_tree")])
    subroots = stored(subroots.select(
        "source_tree", "digest", "position", F.col("group_start").alias("tree"), F.col("group_rows").alias("tree_nodes")
    ), "subroots")
    whole = _climb(subroots.select("tree", "tree_nodes", "position", "digest"))
    top = whole[-1].select("tree", "position", F.array().cast("array<string>").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    outer = _descend(whole, top).select("position", "proof", F.col("digest").alias("subroot"), "root")
    outer = outer.join(subroots.select("position", "source_tree"), "position").select(
        F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("position"), "proof", "subroot", "root"
    )
    return _descend(sources, stored(outer, "outer-nodes")).select(
        F.col("id").cast("long").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
