"""Words and word windows of many texts at once, as numpy arrays inside Spark tasks.

A word is a run of characters other than space and the controls U+0009 to U+000D.
Those are single bytes in UTF-8, so words are found and hashed on the encoded
bytes. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Encoded text handled at once inside a task; one longer text is a slice of its own.
SLICE_BYTES = 2 << 20
#: Values hashed in one turn. Workers keep the powers for a turn, so they must stay few.
TURN = 1 << 18
#: Room for the last word or window of a turn.
PASSAGE = 1 << 12

_U = np.uint64
_SEED = 20_240_229
_BASE = 0x9E3779B97F4A7C15 | 5
_WINDOW_BASE = 0xC2B2AE3D27D4EB4D


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The encoded bytes of all texts in a row, and where each text starts; nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about `most` bytes of text, so memory follows the longest text, not the batch."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def in_slices(batches: Iterator[pa.RecordBatch], work: Callable[[pa.RecordBatch], pa.RecordBatch], within: str | None = None) -> Iterator[pa.RecordBatch]:
    """What `work` returns for each slice of the batches.

    Arrow keeps freed memory for itself, over 100 MB in a worker that has seen many
    slices. It is given back after each, as workers live on and others need it.
    """
    for batch in batches:
        if within is not None:
            batch = batch.append_column("text", batch.column("row").field(within))
        for part in slices(batch, "text"):
            yield work(part)
            pa.default_memory_pool().release_unused()


def map_texts(
    rows: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, within: str | None = None, **columns: Column
) -> DataFrame:
    """Apply `work` to slices of the given columns. No shuffle.

    `text` must be among them, or be the field `within` of the struct `row`, so that it is sent to the workers only once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_slices(batches, work, within)

    return rows.select(*(column.alias(name) for name, column in columns.items())).mapInArrow(run, schema)


@cache
def _letters(fold: bool) -> np.ndarray:
    """A random 64-bit value for each byte; A-Z share those of a-z if `fold`."""
    values = np.random.default_rng(_SEED).integers(1, 2**63, 256, np.int64).astype(_U) * _U(2) + _U(1)
    if fold:
        values[65:91] = values[97:123]
    return values


@cache
def _spaces() -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[[32, *range(9, 14)]] = True
    return flags


_powers_of: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _steps(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor & (2**64 - 1), _U)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n; those for one very long word are not kept."""
    up, down = _powers_of.get(base, (_steps(base, 0),) * 2)
    if len(up) < n:
        size = max(n, TURN + PASSAGE)
        up, down = _steps(base, size), _steps(pow(base, -1, 2**64), size)
        if size == TURN + PASSAGE:
            _powers_of[base] = up, down
    return up[:n], down[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all its bits."""
    values = (values ^ (values >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U(27))) * _U(0x94D049BB133111EB)
    return values ^ (values >> _U(31))


def _sums(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end], the same wherever the run stands."""
    up, down = _powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, _U)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends (in bytes) and hashes of the words, and the first word of each text (one more entry: their number)."""
    space = _spaces()[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~space
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False  # a word ends with its text
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    after[offsets[1:] - 1] = False  # for an empty text this is the end of the one before it, or -1
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(starts), _U)
    letters = _letters(fold)
    at = 0
    while at < len(starts):  # long texts in turns, each of whole words
        upto = max(at + 1, int(np.searchsorted(starts, starts[at] + TURN)))
        low, high = starts[at], ends[upto - 1]
        hashes[at:upto] = _sums(letters[data[low:high]], _BASE, starts[at:upto] - low, ends[at:upto] - low)
        at = upto
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts (as word numbers) and hashes of all windows of `length` words that lie within one text."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    whole = np.ones(n, bool)
    for back in range(1, length):  # windows that start less than `length` words before the end of a text
        ends = first[1:] - back
        whole[ends[(ends >= first[:-1]) & (ends < n)]] = False
    starts = np.flatnonzero(whole)
    out = np.empty(len(starts), _U)
    at = 0
    while at < len(starts):
        upto = min(len(starts), at + int(np.searchsorted(starts[at : at + TURN], starts[at] + TURN)))
        low, high = starts[at], starts[upto - 1] + length
        out[at:upto] = _sums(hashes[low:high], _WINDOW_BASE, starts[at:upto] - low, starts[at:upto] + length - low)
        at = upto
    return starts, out
