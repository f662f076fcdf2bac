"""Link documents whose sets of five-word shingles overlap by three quarters, and group the linked ones.

The sets form a sparse matrix of documents by shingles, and the overlaps of all pairs
are its product with its transpose. Only a small part of that product can reach the
threshold, and bounds that follow from the sizes of the sets find it:

- Screening: the corpus says how many documents hold each shingle, for the half of all
  shingles with the smaller hashes. A document that shares too few of them can't have a
  link. Most documents end here. Of those left, each different set counts once, and
  all of its shingles are looked up among these sets, which rules out more.
- Columns: a document needs only its `size / 4 + 1` rarest shingles to meet each
  partner in at least one column.
- Blocks: documents that share a widespread column form blocks of bounded size. Two
  blocks that share a column are multiplied once, all their documents at a time, unless
  their sizes rule out a link. So documents cost a row for each block they meet, not
  for each other document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import exchange, texts
from retailflow.operators.components import components
from retailflow.session import stored

SHINGLE_WORDS = 5
#: Most documents and shingles in a block, and products that one task computes.
BLOCK_DOCS, BLOCK_SHINGLES, PRODUCTS_PER_TASK = 256, 1 << 16, 64
#: Columns that are multiplied at once.
PANEL = 4_096

_HALF = np.uint64(1 << 63)


def _shingle_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, one text after the other, and where each begins."""
    data, offsets = texts.text_bytes(batch.column("text"))
    _, _, hashes, first = texts.word_hashes(data, offsets, fold=True)
    sizes = np.diff(first)
    starts, shingles = texts.windows(hashes, first, SHINGLE_WORDS)
    of = np.searchsorted(first, starts, "right") - 1
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    whole = [texts.windows(hashes[first[k] : first[k + 1]], np.array([0, sizes[k]]), int(sizes[k]))[1][0] ^ texts.mix(sizes[k : k + 1].astype(np.uint64))[0] for k in short]
    of = np.concatenate((of, short))
    shingles = np.concatenate((shingles, np.array(whole, np.uint64)))
    order = np.lexsort((shingles, of))
    of, shingles = of[order], shingles[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(of[new], np.arange(batch.num_rows + 1))


def _chunk_sets(chunk: pa.Table) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
    ids, sets, sizes = [], [], []
    for part_ids, part in exchange.parts(chunk):
        shingles, begin = _shingle_sets(part)
        ids.append(part_ids)
        sets.append(shingles)
        sizes.append(np.diff(begin))
    return ids, np.concatenate(sets), np.concatenate(sizes)


def _lower_half(shingles: np.ndarray) -> np.ndarray:
    """The shingles with the smaller hashes, spread over the whole range again."""
    return shingles[shingles < _HALF] << np.uint64(1)


def _ask_holders(chunk: pa.Table, items: exchange.Items) -> pa.Table:
    return items.requests(chunk, hashes=items.low(), counts=np.minimum(items.counts, 255).astype(np.uint8))


def _requests(buckets: int):
    def requests(chunk: pa.Table) -> pa.Table:
        _, shingles, _ = _chunk_sets(chunk)
        return _ask_holders(chunk, exchange.Items(_lower_half(shingles), buckets))

    return requests


def _holders(rows: list[dict]) -> list[np.ndarray]:
    """For each hash, 0 if one document has it, else the binary magnitude of their number (at most 255 from each chunk)."""
    each = [np.frombuffer(row["hashes"], np.uint32) for row in rows]
    _, inverse = np.unique(np.concatenate(each), return_inverse=True)
    counts = np.bincount(inverse, np.concatenate([np.frombuffer(row["counts"], np.uint8) for row in rows]))
    magnitude = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.uint8)[inverse]
    return np.split(magnitude, np.cumsum([len(e) for e in each])[:-1])


def _measure(buckets: int):
    """Size of each document's set; for those that can have links also the set and its key."""

    def measure(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        ids, shingles, sizes = _chunk_sets(chunk)
        known = shingles < _HALF
        alone = np.zeros(len(shingles), bool)
        alone[known] = exchange.Items(_lower_half(shingles), buckets).answers(replies) == 0
        ends = np.cumsum(sizes)
        keys, sets = [], []
        for start, end in zip(ends - sizes, ends):
            own = shingles[start:end]
            if not len(own) or 4 * np.count_nonzero(alone[start:end]) > len(own):
                keys.append(None), sets.append(None)
                continue
            with np.errstate(over="ignore"):
                keys.append(int(texts.mix(np.array([np.sum(texts.mix(own)) + np.uint64(len(own))], np.uint64)).view(np.int64)[0]))
            sets.append(own.view(np.int64))
        return pa.table({
            "doc_id": pa.chunked_array(ids), "n_shingles": pa.array(sizes, pa.int64()),
            "set_key": pa.array(keys, pa.int64()), "shingles": pa.array(sets, pa.list_(pa.int64())),
        })

    return measure


def _flat_sets(chunk: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The rows of a chunk of sets in a fixed order, their shingles one set after the other, and the sets' sizes."""
    chunk = chunk.sort_by("set_key")
    sets = chunk.column("shingles")
    return chunk, pc.list_flatten(sets).to_numpy().view(np.uint64), pc.list_value_length(sets).to_numpy()


def _set_requests(buckets: int):
    def requests(chunk: pa.Table) -> pa.Table:
        return _ask_holders(chunk, exchange.Items(_flat_sets(chunk)[1], buckets))

    return requests


_COLUMNS = pa.list_(pa.struct([("column", pa.int64()), ("place", pa.int32()), ("holders", pa.int32())]))


def _rarest(buckets: int):
    """The rarest shingles of each set that can still have links, with their places from the rarest."""

    def rarest(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        chunk, shingles, sizes = _flat_sets(chunk)
        holders = exchange.Items(shingles, buckets).answers(replies)
        ends = np.cumsum(sizes)
        columns = []
        for start, end in zip(ends - sizes, ends):
            own, rank = shingles[start:end], holders[start:end]
            if 4 * np.count_nonzero(rank == 0) > len(own):
                columns.append([])
                continue
            first = np.lexsort((own, rank))[: len(own) // 4 + 1]
            shared = np.flatnonzero(rank[first] > 0)
            found = zip(own[first[shared]].view(np.int64).tolist(), shared.tolist(), rank[first[shared]].tolist())
            columns.append([{"column": c, "place": k, "holders": r} for c, k, r in found])
        return pa.table({"set_key": chunk.column("set_key"), "size": pa.array(sizes, pa.int64()), "columns": pa.array(columns, _COLUMNS)})

    return rarest


def _blocks(columns: DataFrame) -> DataFrame:
    """(set_key, block): sets with the same most widespread column share blocks, those of similar size the same one."""
    chosen = columns.groupBy("set_key", "size").agg(F.min_by("column", F.struct(-F.col("holders"), "column")).alias("of"))
    totals = chosen.groupBy("of").agg(F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    totals = totals.select(F.col("of").alias("total_of"), F.ceil("blocks").alias("blocks"))
    return chosen.join(totals, F.col("of") == F.col("total_of")).select(
        "set_key", F.xxhash64("of", F.pmod(F.xxhash64("set_key"), F.col("blocks"))).alias("block")
    )


def _products(columns: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pairs of blocks (a, b) that share a column in which the sizes of their sets allow a link.

    Linked sets share at least 3/7 of the sum of their sizes, and none of it comes before
    the first column they share.
    """
    held = columns.join(blocks, "set_key").groupBy("column", "block").agg(
        F.count(F.lit(1)).alias("sets"), F.min("size").alias("least"), F.max(F.col("size") - F.col("place")).alias("left")
    )
    a, b = (held.select("column", *(F.col(c).alias(f"{c}_{side}") for c in ("block", "sets", "least", "left"))) for side in "ab")
    needed = F.ceil((F.col("least_a") + F.col("least_b")) * 3 / 7 - 1e-6)
    several = (F.col("block_a") < F.col("block_b")) | ((F.col("block_a") == F.col("block_b")) & (F.col("sets_a") > 1))
    both = a.join(b, "column").where(several & (F.col("left_a") >= needed) & (F.col("left_b") >= needed))
    return both.select(F.col("block_a").alias("a"), F.col("block_b").alias("b")).distinct()


class _Block:
    """The sets of a block as rows of the matrix."""

    def __init__(self, sets: pa.Table) -> None:
        self.keys, self.copies = sets.column("set_key").to_numpy(), sets.column("copies").to_numpy()
        self.sizes = pc.list_value_length(sets.column("shingles")).to_numpy()
        self.shingles = pc.list_flatten(sets.column("shingles")).to_numpy()
        self.rows = np.repeat(np.arange(len(self.keys)), self.sizes)
        self.distinct, self.counts = np.unique(self.shingles, return_counts=True)

    def panel(self, columns: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(columns, self.shingles), len(columns) - 1)
        held = columns[at] == self.shingles
        out = np.zeros((len(self.keys), len(columns)), np.float32)
        out[self.rows[held], at[held]] = 1
        return out


def _linked(a: _Block, b: _Block) -> np.ndarray:
    """Which sets of two blocks overlap by at least three quarters of their union."""
    columns = a.distinct[a.counts > 1] if a is b else np.intersect1d(a.distinct, b.distinct, assume_unique=True)
    overlap = np.zeros((len(a.keys), len(b.keys)), np.float32)
    for start in range(0, len(columns), PANEL):
        part = columns[start : start + PANEL]
        overlap += a.panel(part) @ b.panel(part).T
    linked = 7 * overlap.astype(np.int64) >= 3 * (a.sizes[:, None] + b.sizes)
    if a is b:
        np.fill_diagonal(linked, False)
    return linked


def _multiply(products: pa.Table, sets: pa.Table) -> pa.Table:
    """For each set the rows linked with it in some products, and the smallest key that these links lead to."""
    out = []
    blocks = {}
    order = sets.sort_by("block")
    names, first = np.unique(order.column("block").to_numpy(), return_index=True)
    for name, start, end in zip(names.tolist(), first, [*first[1:], order.num_rows]):
        blocks[name] = _Block(order.slice(start, end - start))
    for name_a, name_b in zip(products.column("a").to_pylist(), products.column("b").to_pylist()):
        a, b = blocks[name_a], blocks[name_b]
        linked = _linked(a, b)
        if not linked.any():
            continue
        least_a, least_b, before = a.keys.copy(), b.keys.copy(), None
        most = np.iinfo(np.int64).max
        while before is None or (before != least_a).any():
            before = least_a.copy()
            least_b = np.minimum(least_b, np.where(linked, least_a[:, None], most).min(0))
            least_a = np.minimum(least_a, np.where(linked, least_b, most).min(1))
        out.append((a.keys, linked @ b.copies, least_a))
        if a is not b:
            out.append((b.keys, a.copies @ linked, least_b))
    keys, links, least = (np.concatenate(c) if out else np.zeros(0, np.int64) for c in (zip(*out) if out else ((),) * 3))
    some = links > 0
    return pa.table({"set_key": keys[some], "links": links[some].astype(np.int64), "least": least[some]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of `docs` (doc_id, text): doc_id, n_shingles, component_id, n_links.

    Words are lower-cased in A-Z only. A text of one to four words has one shingle, the
    whole of it; a null text, or one without words, has none and is linked with nothing.
    `component_id` is the smallest doc_id that links lead to, so the document itself if
    it has none, and `n_links` the number of other rows linked with this one, equal texts
    included. Rows with the same doc_id are told apart by their texts. Intermediate
    results are written to the shared checkpoint folder.
    """
    chunks, buckets = exchange.in_chunks(docs)
    asked = exchange.requests_schema("hashes", "counts")
    replies = exchange.ask(chunks.groupBy("chunk").applyInArrow(_requests(buckets), asked), _holders)
    measured = stored(chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(
        _measure(buckets), "doc_id long, n_shingles long, set_key long, shingles array<long>"
    ), "shingles")

    # Documents with equal sets are one row of the matrix.
    candidates = measured.where("set_key is not null")
    sets = stored(candidates.groupBy("set_key").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("shingles").alias("shingles")
    ), "sets")
    chunked = sets.select(F.pmod(F.xxhash64("set_key"), F.lit(buckets)).alias("chunk"), "set_key", "shingles").groupBy("chunk")
    replies = exchange.ask(chunked.applyInArrow(_set_requests(buckets), asked), _holders)
    columns = chunked.cogroup(replies.groupBy("chunk")).applyInArrow(
        _rarest(buckets), "set_key long, size long, columns array<struct<column: long, place: int, holders: int>>"
    )
    columns = stored(columns.select("set_key", "size", F.explode("columns").alias("found")).select("set_key", "size", "found.*"), "columns")

    blocks = stored(_blocks(columns), "blocks")
    products = stored(_products(columns, blocks), "products")
    tasks = max(exchange.LEAST_GROUPS, products.count() // PRODUCTS_PER_TASK)
    products = products.select(F.pmod(F.xxhash64("a", "b"), F.lit(tasks)).alias("task"), "a", "b")
    needed = products.select(F.col("task").alias("to"), F.col("a").alias("block")).union(products.select("task", "b")).distinct()
    sent = sets.join(blocks, "set_key").join(needed, "block").select("to", "block", "set_key", "copies", "shingles")
    found = stored(
        products.groupBy("task").cogroup(sent.groupBy("to")).applyInArrow(_multiply, "set_key long, links long, least long"), "links"
    )

    groups = components(found.select(F.col("set_key").alias("a"), F.col("least").alias("b")))
    links = found.groupBy(F.col("set_key").alias("node")).agg(F.sum("links").alias("links"))
    named = sets.select("set_key", "first", "copies").join(groups.join(links, "node").withColumnRenamed("node", "set_key"), "set_key", "left")
    named = named.withColumn("component", F.coalesce("component", "set_key"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(named.join(smallest, "component").select(
        F.col("set_key").alias("of"), "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    ), "components")
    grouped = candidates.join(named, F.col("set_key") == F.col("of")).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "n_links")
    others = measured.where("set_key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    return grouped.union(others)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(texts.documents(spark, folder))
