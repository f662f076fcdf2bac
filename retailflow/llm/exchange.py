"""Ask, for each of billions of hashed items in documents, what the whole corpus knows about it.

Documents are dealt into chunks of bounded size. Each chunk packs the hashes of its
distinct items by bucket and sends one row of binary data to each bucket that has any; the
bucket answers with one value for each hash, in the same order. That moves a few bytes per
item instead of a row, there are never more rows than items, and an item that all
documents share reaches its bucket once from each chunk. A chunk finds its items again by
computing them anew from its texts, which one shuffle serves to all steps of a query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm import texts

#: Text in a chunk, and text whose items meet in one bucket, on average.
CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
LEAST_GROUPS = 64


def in_chunks(docs: DataFrame) -> tuple[DataFrame, int]:
    """`docs` (doc_id, text) with a column `chunk`, and the number of buckets that suits their size."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(LEAST_GROUPS, size // CHUNK_BYTES)
    chunked = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("long").alias("chunk"), "doc_id", "text")
    return chunked, max(LEAST_GROUPS, size // BUCKET_BYTES)


def parts(chunk: pa.Table) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """The documents of a chunk in a fixed order, in slices; the first item of each pair is their ids."""
    chunk = chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    for batch in chunk.to_batches():
        for part in texts.slices(batch, "text"):
            yield part.column("doc_id"), part


class Items:
    """The distinct hashes of a chunk, and the parts of them that belong to each bucket.

    `place` says for each hash given which of the distinct ones it is, `counts` how often
    each occurs.
    """

    def __init__(self, hashes: np.ndarray, buckets: int) -> None:
        self.hashes, self.place, self.counts = np.unique(hashes, return_inverse=True, return_counts=True)
        # The upper half picks the bucket, in the order of the hashes; within a bucket the lower half tells them apart.
        bucket = ((self.hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        self.begin = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
        self.buckets = bucket[self.begin].astype(np.int64)

    def low(self) -> np.ndarray:
        return (self.hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)

    def requests(self, chunk: pa.Table, note: np.ndarray | None = None, **columns: np.ndarray) -> pa.Table:
        """A row for each bucket with its part of the columns, which have a value for each distinct hash.

        A note comes back to the chunk unchanged, as the reply of a bucket below zero.
        """
        number = chunk.column("chunk")[0].as_py()
        ends = np.append(self.begin[1:], len(self.hashes))
        cut = lambda values: [values[a:b].tobytes() for a, b in zip(self.begin, ends)]
        rows = {"bucket": self.buckets.tolist()} | {name: cut(values) for name, values in columns.items()}
        if note is not None:  # in the last column
            extra = {"bucket": -1 - number, list(columns)[-1]: note.tobytes()}
            rows = {name: [extra.get(name, b""), *values] for name, values in rows.items()}
        types = {"bucket": pa.int64()}
        return pa.table({"chunk": pa.array([number] * len(rows["bucket"]), pa.int64())} | {n: pa.array(v, types.get(n, pa.binary())) for n, v in rows.items()})

    def answers(self, replies: pa.Table) -> np.ndarray:
        """The bytes with which the buckets answered, one for each hash given."""
        out = np.zeros(len(self.hashes), np.uint8)
        for bucket, reply in zip(replies.column("bucket").to_pylist(), replies.column("reply").to_pylist()):
            if bucket >= 0:
                start = self.begin[np.searchsorted(self.buckets, bucket)]
                out[start : start + len(reply)] = np.frombuffer(reply, np.uint8)
        return out[self.place]


def requests_schema(*columns: str) -> str:
    return ", ".join(["chunk long", "bucket long", *(f"{name} binary" for name in columns)])


def ask(requests: DataFrame, answer: Callable[[list[dict]], list[np.ndarray]]) -> DataFrame:
    """Bring requests (chunk, bucket and binary columns) to their buckets.

    `answer` gets all rows of a bucket and returns an array for each. The result has a
    row (chunk, bucket, reply) for each request.
    """

    def reply(bucket: pa.Table) -> pa.Table:
        rows = bucket.to_pylist()
        out = [list(row.values())[-1] for row in rows] if rows[0]["bucket"] < 0 else [a.tobytes() for a in answer(rows)]
        return pa.table({"chunk": bucket.column("chunk"), "bucket": bucket.column("bucket"), "reply": pa.array(out, pa.binary())})

    return requests.groupBy("bucket").applyInArrow(reply, "chunk long, bucket long, reply binary")
