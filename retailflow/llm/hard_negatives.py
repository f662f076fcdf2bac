"""Mine hard negatives: rows of other labels that are nearly as close to an anchor as its own kind.

Closeness is the inner product, so long vectors matter and angles alone don't decide.
Rows are sorted into buckets of similar length, and a bucket keeps a sorted list of each
coordinate. What an anchor has found so far says which score is still of use. With the
length of a bucket that gives the largest angle a useful row can have, and so a range of
values for each coordinate. The anchor looks up the ranges of its largest coordinates,
and only rows within all of them are compared in full.

The set of anchors meets all rows in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.operators import numbered
from retailflow.session import stored

#: Rows of similar length that share coordinate lists, and rows and anchors that meet in one task.
BUCKET_ROWS, TILE_ROWS, TILE_ANCHORS = 4_096, 16_384, 2_048
#: Coordinates of an anchor whose ranges are looked up.
FOCUS = 3
#: Anchors for which more than this share of a bucket is left are compared with all of it at once.
DENSE = 0.2
#: Largest sum of products that doubles hold exactly.
EXACT = float(1 << 53)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, with zeros for missing coordinates."""
    flat = vectors.combine_chunks()
    sizes = flat.value_lengths().to_numpy()
    out = np.zeros((len(flat), width))
    out[np.arange(width) < sizes[:, None]] = flat.flatten().to_numpy()
    return out


class _Bucket:
    """Rows of similar length with a sorted list of each coordinate of their directions."""

    def __init__(self, matrix: np.ndarray) -> None:
        self.matrix = matrix
        lengths = np.sqrt((matrix**2).sum(1))
        self.longest = lengths.max()
        self.directions = matrix / np.maximum(lengths, 1e-300)[:, None]
        self.orders = np.argsort(self.directions, axis=0)
        self.lists = np.take_along_axis(self.directions, self.orders, axis=0)

    def candidates(self, anchors: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
        """Groups of anchors (by number) and the rows to compare them with; None stands for all rows.

        Left out are rows that can't reach an anchor's `least` score.
        """
        lengths = np.sqrt((anchors**2).sum(1))
        with np.errstate(all="ignore"):
            cosine = np.where((least > 0) & (lengths > 0), least / (lengths * self.longest) - 1e-9, -1.0)
        open_ = np.flatnonzero((cosine <= 1) & ~((least > 0) & (lengths * self.longest == 0)))
        anchors, cosine = anchors[open_] / np.maximum(lengths[open_], 1e-300)[:, None], np.maximum(cosine[open_], -1.0)
        focus = np.argsort(-np.abs(anchors), axis=1)[:, :FOCUS]
        angle = np.arccos(np.clip(np.take_along_axis(anchors, focus, axis=1), -1, 1))
        widest = np.arccos(cosine)[:, None]
        low = np.cos(np.minimum(angle + widest, np.pi)) - 1e-9
        high = np.cos(np.maximum(angle - widest, 0)) + 1e-9
        first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for c in np.unique(focus):
            at = focus == c
            first[at] = np.searchsorted(self.lists[:, c], low[at], "left")
            last[at] = np.searchsorted(self.lists[:, c], high[at], "right")
        shortest = (last - first).argmin(1)
        every = np.arange(len(open_))
        dense = (last - first)[every, shortest] > DENSE * len(self.matrix)
        if dense.any():
            yield open_[dense], None
        for k in np.flatnonzero(~dense):
            s = shortest[k]
            rows = self.orders[first[k, s] : last[k, s], focus[k, s]]
            own = self.directions[rows[:, None], focus[k]]
            yield open_[k : k + 1], rows[((own >= low[k]) & (own <= high[k])).all(1)]


def _exact(anchors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Inner products of integers; in whole numbers where doubles would round."""
    if np.abs(anchors).max(initial=0) * np.abs(matrix).max(initial=0) * anchors.shape[1] >= EXACT:
        return anchors.astype(np.int64) @ matrix.astype(np.int64).T
    return (anchors @ matrix.T).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:most]
    return scores[order], ids[order]


class _Positives:
    """The best rows of an anchor's own label."""

    def __init__(self, anchor: dict, most: int) -> None:
        self.label, self.id, self.most = anchor["label"], anchor["vec_id"], most
        self.scores = self.ids = np.zeros(0, np.int64)
        self.least = -np.inf

    def offer(self, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        fit = np.flatnonzero((scores >= self.least) & (labels == self.label) & (ids != self.id))
        if len(fit):
            self.scores, self.ids = _best(np.append(self.scores, scores[fit]), np.append(self.ids, ids[fit]), self.most)
            self.least = self.scores[-1] if len(self.ids) == self.most else -np.inf

    def found(self) -> list[dict]:
        return [{"anchor_id": self.id, "id": i, "score": s} for s, i in zip(self.scores.tolist(), self.ids.tolist())]


class _Negatives:
    """For each positive of an anchor, the best rows of other labels within its band of scores."""

    def __init__(self, anchor: dict, most: int, band: tuple[int, int]) -> None:
        self.label, self.id, self.most = anchor["label"], anchor["vec_id"], most
        self.bands = [(p, -(-band[0] * p["score"] // 100), band[1] * p["score"] // 100) for p in anchor["positives"]]
        self.bands = [b for b in self.bands if b[1] <= b[2]]
        self.kept = [(np.zeros(0, np.int64),) * 2 for _ in self.bands]
        self._limit()

    def _limit(self) -> None:
        """Rows below `least` are of no use to any positive."""
        needed = [scores[-1] if len(scores) == self.most else low for (scores, _), (_, low, _) in zip(self.kept, self.bands)]
        self.least, self.highest = min(needed, default=np.inf), max((b[2] for b in self.bands), default=-np.inf)

    def offer(self, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        fit = np.flatnonzero((scores >= self.least) & (scores <= self.highest) & (labels != self.label))
        if not len(fit):
            return
        scores, ids = scores[fit], ids[fit]
        for k, (_, low, high) in enumerate(self.bands):
            within = (scores >= low) & (scores <= high)
            if within.any():
                self.kept[k] = _best(np.append(self.kept[k][0], scores[within]), np.append(self.kept[k][1], ids[within]), self.most)
        self._limit()

    def found(self) -> list[dict]:
        return [
            {"anchor_id": self.id, "positive_id": p["id"], "positive_score": p["score"], "id": i, "score": s}
            for (p, _, _), (scores, ids) in zip(self.bands, self.kept) for s, i in zip(scores.tolist(), ids.tolist())
        ]


def _search(start: Callable[[dict], _Positives | _Negatives], schema: pa.Schema, rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """What the anchors of a tile find among its rows, longest first."""
    if not rows.num_rows or not anchors.num_rows:
        return schema.empty_table()
    rows = rows.sort_by("position")
    width = max(int(np.max(t.column("vector").combine_chunks().value_lengths().to_numpy(), initial=0)) for t in (rows, anchors))
    matrix, wanted = _matrix(rows.column("vector"), width), _matrix(anchors.column("vector"), width)
    ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
    searches = [start(anchor) for anchor in anchors.drop_columns("vector").to_pylist()]
    for begin in range(0, len(matrix), BUCKET_ROWS):
        own = slice(begin, begin + BUCKET_ROWS)
        bucket, bucket_ids, bucket_labels = _Bucket(matrix[own]), ids[own], labels[own]
        least = np.array([s.least for s in searches], float)
        for group, some in bucket.candidates(wanted, least):
            some = slice(None) if some is None else some
            for part in np.array_split(group, -(-len(group) // 256)):
                for k, scores in zip(part, _exact(wanted[part], bucket.matrix[some])):
                    searches[k].offer(scores, bucket_ids[some], bucket_labels[some])
    return pa.Table.from_pylist([row for search in searches for row in search.found()], schema)


def _in_tiles(rows: DataFrame, anchors: DataFrame, work: Callable[[dict], object], columns: list[str], rank_by: list[str], most: int) -> DataFrame:
    """Bring each tile of anchors to each tile of rows, and keep the best `most` finds of all tiles."""
    across, down = (F.max("tile") + 1 for _ in range(2))
    tiles_of_rows, tiles_of_anchors = rows.agg(across).first()[0] or 0, anchors.agg(down).first()[0] or 0
    # Tile numbers are long on both sides. Spark deals equal numbers of different types to different tasks, where tiles would miss each other.
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(n, 1) - 1).cast("long")))
    everywhere = lambda table, own, other, n: table.withColumn(own, F.col("tile").cast("long")).drop("tile").withColumn(other, numbers(n))
    keys = ["row_tile", "anchor_tile"]
    left = everywhere(rows, *keys, tiles_of_anchors).groupBy(*keys)
    right = everywhere(anchors, *reversed(keys), tiles_of_rows).groupBy(*keys)
    schema = pa.schema([(name, pa.int64()) for name in columns])
    found = left.cogroup(right).applyInArrow(partial(_search, work, schema), ", ".join(f"{name} long" for name in columns))
    best = Window.partitionBy(*rank_by).orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def mine(rows: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives for the rows of `rows` (vec_id, label, embedding) that `is_anchor` picks.

    Components are multiplied by `scale` and rounded down, and scores are inner products of
    these integers. An anchor's positives are the `positives` other rows of its label with
    the highest scores. For each of them the result has up to `negatives` rows of other
    labels, the highest scores first among those between `band[0]` and `band[1]` percent
    of the positive's: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. Ties go to the smaller vec_id.

    Rows without a vec_id, label or vector, or with a component that is null or not
    finite, take no part. Of rows with the same vec_id one counts, the first by label and
    vector. Missing components of shorter vectors are 0. No rows give no rows.
    """
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fit = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("anchor"))
    fit = fit.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(~F.coalesce(unfit, F.lit(False)))
    fit = fit.select("vec_id", F.struct("label", vector.alias("vector"), "anchor").alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x.cast("double"))
    sorted_rows = stored(numbered(fit.select("vec_id", "row.*"), [-length, F.col("vec_id")]).drop("group_rows", "group_start"), "by-length")

    tiles = sorted_rows.select("vec_id", "label", "vector", "position", F.floor(F.col("position") / TILE_ROWS).alias("tile"))
    chosen = numbered(sorted_rows.where("anchor").select("vec_id", "label", "vector"), [F.col("vec_id")])
    anchors = stored(chosen.select("vec_id", "label", "vector", F.floor(F.col("position") / TILE_ANCHORS).alias("tile")), "anchors")
    near = _in_tiles(tiles, anchors, partial(_Positives, most=positives), ["anchor_id", "id", "score"], ["anchor_id"], positives)
    near = stored(near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")), "positives")
    anchors = anchors.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    columns = ["anchor_id", "positive_id", "positive_score", "id", "score"]
    found = _in_tiles(tiles, anchors, partial(_Negatives, most=negatives, band=band), columns, columns[:2], negatives)
    return found.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
