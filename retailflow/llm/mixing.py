"""Mix sources of documents to target weights by balanced sampling.

A source gets more or less than its own size, so each of its documents is taken a whole
number of times plus once more with a fractional probability. Drawing these last copies
one by one would miss the target by chance. The cube method moves the probabilities of a
few documents at a time, in the one direction that changes neither the expected words
nor the expected documents of the source, until one of them is settled at 0 or 1.

That runs in blocks of bounded size. Long documents are settled first, against all others
of their block, since one left to the end would miss the target by its length. Each block
leaves at most two documents unsettled; they meet in new blocks, until a source has a
single block. Its last two are rounded to the result nearest to the target.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import texts
from retailflow.operators import numbered
from retailflow.session import stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_REPEATS = 3
BLOCK_ROWS = 20_000
#: Documents with more than this part of a block's words are settled first.
LARGE = 1_000

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The words to take from each source of `sized` (source, size): source, source_size, target.

    Sources share the total size by weight. One that would exceed `most` times its own
    size stops there, and the others share the rest. Weights go by code points, null last.
    """
    sources = sized.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    sources = numbered(sources, [F.col("source").isNull(), F.col("source")])
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("position") % len(weights) + 1).cast("int"))
    sources = stored(sources.select("source", "source_size", (F.col("source_size") * float(most)).alias("limit"), weight.alias("weight")), "sources")
    # One unit of weight brings `share` words. It only grows while sources reach their limits.
    share, full = 0.0, -1
    while True:
        stopped = F.col("weight") * share >= F.col("limit")
        total, taken, free, now_full = sources.agg(
            F.sum("source_size"), F.sum(F.when(stopped, F.col("limit")).otherwise(0.0)), F.sum(F.when(stopped, 0.0).otherwise(F.col("weight"))), F.count_if(stopped)
        ).first()
        if now_full == full or not free:
            break
        share, full = (total - taken) / free, now_full
    return sources.select("source", "source_size", F.least("limit", F.col("weight") * share).alias("target"))


def _shift(p: np.ndarray, rows: np.ndarray, way: np.ndarray, draw: Random, ahead: bool | None = None) -> None:
    """Move the probabilities of some rows one way or the other, until one of them is settled at 0 or 1.

    The chance of either way keeps every row's expected value as it was, unless `ahead` picks one.
    """
    rows, way = rows[way != 0], way[way != 0]
    now = p[rows]
    forth = np.where(way > 0, 1 - now, now) / np.abs(way)
    back = np.where(way > 0, now, 1 - now) / np.abs(way)
    if ahead is None:
        ahead = draw.random() * (forth.min() + back.min()) < back.min()
    room = forth if ahead else back
    p[rows] = np.clip(now + (1 if ahead else -1) * room.min() * way, 0, 1)
    settled = room.argmin()
    p[rows[settled]] = float((way[settled] > 0) == ahead)


def _settle_large(p: np.ndarray, sizes: np.ndarray, draw: Random, both: bool) -> bool:
    """Settle documents that hold over a thousandth of all words; the others make up for each, a little each.

    They keep the expected words, and with `both` also the expected documents; the result
    tells whether that was possible. Without `both`, a document that the others can't
    make up for is left out, or taken.
    """
    large = np.flatnonzero(sizes * LARGE > sizes.sum())
    for k in large[np.argsort(-sizes[large], kind="stable")]:
        while 0 < p[k] < 1:
            others = np.flatnonzero((p > 0) & (p < 1))
            others = others[others != k]
            room, own = p[others] * (1 - p[others]), sizes[others]
            mean = room @ own / room.sum() if both and len(others) else 0.0
            spread = room @ (own - mean) ** 2
            if len(others) < 2 or spread < 1e-9:
                return sizes[k] * LARGE < 10 * sizes.sum()
            way = -room * (both / room.sum() + (sizes[k] - mean) / spread * (own - mean))
            can_take, can_leave = p[others] @ own >= (1 - p[k]) * sizes[k], (1 - p[others]) @ own >= p[k] * sizes[k]
            _shift(p, np.append(others, k), np.append(way, 1.0), draw, None if both or can_take == can_leave else bool(can_take))
    return True


def balance(p: np.ndarray, sizes: np.ndarray, draw: Random, land: bool) -> np.ndarray:
    """Settle all probabilities but two, with their sum weighted by size unchanged; with `land` those two as well.

    Their plain sum stays too, unless a few very long documents leave no way to keep both.
    """
    start, sizes, unsettled = p, sizes.astype(float), []
    for both in (True, False):
        p = start.copy()
        if _settle_large(p, sizes, draw, both):
            break
    for k in np.flatnonzero((p > 0) & (p < 1)).tolist():
        unsettled.append(k)
        if len(unsettled) == 3:
            a, b, c = sizes[unsettled]
            way = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
            _shift(p, np.array(unsettled), np.array(way, float), draw)
            unsettled = [k for k in unsettled if 0 < p[k] < 1]
    if land and unsettled:
        off = lambda ends: (abs(np.subtract(ends, p[unsettled]) @ sizes[unsettled]), abs(sum(ends) - p[unsettled].sum()))
        p[unsettled] = min(product((0.0, 1.0), repeat=len(unsettled)), key=off)
    return p


def _balance_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("position")
    first = {name: block.column(name)[0].as_py() for name in ("doc_id", "position", "group_rows")}
    draw = Random(f"{first['doc_id']} {first['position']}")
    p = balance(block.column("p").to_numpy(), block.column("size").to_numpy(), draw, first["group_rows"] <= BLOCK_ROWS)
    return block.set_column(block.schema.get_field_index("p"), "p", pa.array(p)).select(["source", "doc_id", "size", "repeats", "p"])


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """How often to take each row of `docs` (doc_id, source, text): doc_id, source, size, source_size, target, copies.

    `size` is the number of words. Each source's words, copies included, come as near to
    its `target` as its documents allow; see `source_targets`. The draw depends on the
    rows alone, so reruns agree. A null text has no words; a source without words has
    target 0 and no copies. Repeated rows are drawn one by one. No rows give no rows.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", words.alias("size")), "sizes")
    targets = stored(source_targets(sized, weights, most), "targets")
    of = targets.select(F.col("source").alias("of"), (F.col("target") / F.greatest("source_size", F.lit(1))).alias("rate"))
    rows = sized.join(of, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "doc_id", "size", F.floor("rate").alias("repeats"), (F.col("rate") - F.floor("rate")).alias("p")
    )
    settled = []
    while not settled or not rows.isEmpty():
        blocks = numbered(rows, [F.col("doc_id"), F.col("size")], "source")
        blocks = blocks.withColumn("block", F.floor(F.col("position") / BLOCK_ROWS)).groupBy("group_start", "block")
        moved = stored(blocks.applyInArrow(_balance_block, "source string, doc_id long, size long, repeats long, p double"), "balanced")
        settled.append(moved.where("p in (0, 1)"))
        rows = moved.where("p > 0 and p < 1")
    drawn = reduce(DataFrame.union, settled)
    return drawn.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("repeats") + F.col("p")).cast("long").alias("copies")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mix(texts.documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
