"""Remove passages of 50 words or more that an earlier document already has.

Each document is cut into blocks of 25 words, side by side; those are the anchors. Any
repeated passage of 50 words holds a whole anchor of each document that has it. So
every rolling window of 25 words is looked up among the anchors, and hits are extended
to the full length: all windows of 50 words around a hit are compared across documents.
Runs of such windows make up the maximal repeats.
"""

from __future__ import annotations

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import exchange, texts

PASSAGE_WORDS = 50
ANCHOR_WORDS = PASSAGE_WORDS // 2


class _Chunk:
    """The words of a chunk's documents, numbered through, and their windows."""

    def __init__(self, chunk: pa.Table) -> None:
        self.ids, self.texts, hashes, sizes = [], [], [], []
        for ids, part in exchange.parts(chunk):
            data, offsets = texts.text_bytes(part.column("text"))
            _, _, words, first = texts.word_hashes(data, offsets)
            self.ids.append(ids)
            self.texts.append(part.column("text"))
            hashes.append(words)
            sizes.append(np.diff(first))
        self.hashes, self.sizes = np.concatenate(hashes), np.concatenate(sizes)
        self.first = np.concatenate(([0], np.cumsum(self.sizes)))

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and hash of each rolling window in documents that are long enough, and whether it is an anchor."""
        starts, hashes = texts.windows(self.hashes, self.first, ANCHOR_WORDS)
        long_enough = np.repeat(self.sizes >= PASSAGE_WORDS, self.sizes)[starts]
        starts, hashes = starts[long_enough], hashes[long_enough]
        within = starts - np.repeat(self.first[:-1], self.sizes)[starts]
        return starts, hashes, within % ANCHOR_WORDS == 0

    def passages(self, replies: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of the windows of full length that hold a hit."""
        at, hashes, _ = self.anchors()
        hits = np.zeros(len(self.hashes) + 1, np.int64)
        hits[at + 1] = exchange.Items(hashes, buckets).answers(replies)
        before = np.cumsum(hits)
        starts, hashes = texts.windows(self.hashes, self.first, PASSAGE_WORDS)
        near = before[starts + PASSAGE_WORDS - ANCHOR_WORDS + 1] > before[starts]
        return starts[near], hashes[near]

    def holders(self, at: np.ndarray, hashes: np.ndarray, buckets: int) -> tuple[exchange.Items, np.ndarray, np.ndarray]:
        """The distinct passages among those that start at `at`, the first document of each, and which of them each one is.

        The latter is -1 where an earlier document of the chunk has the passage.
        """
        ids = np.concatenate([i.fill_null(np.iinfo(np.int64).max).to_numpy() for i in self.ids])
        items = exchange.Items(hashes, buckets)
        holder = np.repeat(ids, self.sizes)[at]
        first = np.full(len(items.hashes), np.iinfo(np.int64).max)
        np.minimum.at(first, items.place, holder)
        return items, first, np.where(holder > first[items.place], -1, items.place)


def _runs(at: np.ndarray) -> np.ndarray:
    """Ascending numbers as the first and last of each run of neighbours."""
    cut = np.flatnonzero(np.diff(at) != 1)
    return np.stack((at[np.append(0, cut + 1)], at[np.append(cut, len(at) - 1)])) if len(at) else np.zeros((2, 0), np.int64)


def _spread(runs: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b + 1) for a, b in runs.T)])


#: What a chunk tells of a window: that an anchor equals it, and that it occurs more than once.
_ANCHOR, _REPEATED = 1, 2


def _probe(buckets: int):
    def probe(chunk: pa.Table) -> pa.Table:
        _, hashes, anchor = _Chunk(chunk).anchors()
        items = exchange.Items(hashes, buckets)
        marks = np.where(items.counts > 1, _REPEATED, 0).astype(np.uint8)
        marks[items.place[anchor]] |= _ANCHOR
        return items.requests(chunk, hashes=items.low(), marks=marks)

    return probe


def _hits(rows: list[dict]) -> list[np.ndarray]:
    """Which windows equal an anchor other than themselves."""
    each = [np.frombuffer(row["hashes"], np.uint32) for row in rows]
    marks = np.concatenate([np.frombuffer(row["marks"], np.uint8) for row in rows])
    _, inverse, counts = np.unique(np.concatenate(each), return_inverse=True, return_counts=True)
    anchored, repeated = np.zeros(len(counts), bool), counts > 1
    anchored[inverse[marks & _ANCHOR > 0]] = True
    repeated[inverse[marks & _REPEATED > 0]] = True
    return np.split((anchored & repeated)[inverse].view(np.uint8), np.cumsum([len(e) for e in each])[:-1])


def _extend(buckets: int):
    """Ask for each passage whether another chunk has it in a document before the first that has it here."""

    def extend(docs: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = _Chunk(docs)
        at, hashes = chunk.passages(replies, buckets)
        items, first, _ = chunk.holders(at, hashes, buckets)
        return items.requests(docs, note=_runs(at), hashes=items.hashes, first=first)  # so that the chunk finds its passages again

    return extend


def _earlier(rows: list[dict]) -> list[np.ndarray]:
    """Which passages a document of another chunk has that comes before the first one here."""
    each = [np.frombuffer(row["first"], np.int64) for row in rows]
    first = np.concatenate(each)
    _, inverse = np.unique(np.concatenate([np.frombuffer(row["hashes"], np.uint64) for row in rows]), return_inverse=True)
    smallest = np.full(inverse.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, inverse, first)
    return np.split((first > smallest[inverse]).view(np.uint8), np.cumsum([len(e) for e in each])[:-1])


def _repeats(chunk: _Chunk, replies: pa.Table, buckets: int) -> np.ndarray:
    """Where the passages of a chunk start that also start in a document with a smaller id."""
    rows = sorted(zip(replies.column("bucket").to_pylist(), replies.column("reply").to_pylist()))
    if not rows:
        return np.zeros(0, np.int64)
    at = _spread(np.frombuffer(rows[0][1], np.int64).reshape(2, -1))
    starts, hashes = texts.windows(chunk.hashes, chunk.first, PASSAGE_WORDS)
    _, _, place = chunk.holders(at, hashes[np.searchsorted(starts, at)], buckets)
    earlier = np.frombuffer(b"".join(reply for _, reply in rows[1:]) + b"\1", bool)  # the last one stands for place -1
    return at[earlier[place]]


def _remove(buckets: int, docs: pa.Table, replies: pa.Table) -> pa.Table:
    chunk = _Chunk(docs)
    edges = np.zeros(len(chunk.hashes) + 1, np.int64)
    at = _repeats(chunk, replies, buckets)
    edges[at] += 1  # no passage starts twice at one place
    edges[at + PASSAGE_WORDS] -= 1
    keep = np.cumsum(edges[:-1]) == 0
    kept_before = np.concatenate(([0], np.cumsum(keep)))
    n_kept = kept_before[chunk.first[1:]] - kept_before[chunk.first[:-1]]
    kept, k = [], 0
    for column in chunk.texts:
        for text in column:
            words = text.as_py().encode().split()  # bytes split at exactly the blanks that part words
            if n_kept[k] < len(words):
                words = compress(words, keep[chunk.first[k] : chunk.first[k + 1]])
            kept.append(b" ".join(words).decode())
            k += 1
    return pa.table({
        "doc_id": pa.chunked_array(chunk.ids), "n_words": pa.array(chunk.sizes, pa.int64()),
        "n_removed": pa.array(chunk.sizes - n_kept, pa.int64()), "kept": pa.array(kept, pa.string()),
    })


def remove_repeats(docs: DataFrame) -> DataFrame:
    """For each row of `docs` (doc_id, text): doc_id, n_words, n_removed, and the `kept` words joined by blanks.

    A word goes if it lies in a window of 50 words that also starts in a document with a
    smaller doc_id. Windows are judged on the texts as they came, so the first holder of
    a passage keeps it. Repeats within one document stay, as do those in rows that share
    a doc_id. Texts under 50 words lose nothing; null texts are empty. A row without a
    doc_id comes after all others.
    """
    chunks, buckets = exchange.in_chunks(docs)
    by_chunk = chunks.groupBy("chunk")
    probes = by_chunk.applyInArrow(_probe(buckets), exchange.requests_schema("hashes", "marks"))
    hits = exchange.ask(probes, _hits).groupBy("chunk")
    passages = by_chunk.cogroup(hits).applyInArrow(_extend(buckets), exchange.requests_schema("hashes", "first"))
    repeats = exchange.ask(passages, _earlier).groupBy("chunk")
    return by_chunk.cogroup(repeats).applyInArrow(partial(_remove, buckets), "doc_id long, n_words long, n_removed long, kept string")


def document_substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the rest."""
    return remove_repeats(texts.documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
