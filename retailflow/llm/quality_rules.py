"""Reject repetitive or incompressible documents by how well zstandard compresses them.

Prose compresses within a narrow band that depends on the length of the text.
Repeated phrases, templates and padding compress far better; encoded or random
characters far worse. The whole text is judged by the band of its length, and so
is each fixed-size chunk, so that a long clean text can't hide a junk half.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import texts

#: (characters in words below which the band holds, least ratio, largest ratio) of text size to compressed size.
BANDS = (
    (1_000, 1.15, 3.0),
    (4_000, 1.3, 4.0),
    (20_000, 1.4, 5.0),
    (float("inf"), 1.5, 7.0),
)
CHUNK_BYTES = 2_048
CHUNK_BAND = (1.25, 4.0)
#: Share of chunks that may lie outside their band.
BAD_CHUNKS = 0.5

MEASURES = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    ratio double, bad_chunks double"""

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_BLANKS = " \t\n\v\f\r"


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words in windows of three that occur twice or more in it."""
    starts, window = texts.windows(hashes, first, 3)
    of = np.searchsorted(first, starts, "right") - 1
    order = np.lexsort((window, of))
    same = (window[order][1:] == window[order][:-1]) & (of[order][1:] == of[order][:-1])
    repeated = np.zeros(len(order), bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    covered = np.zeros(len(hashes) + 1, bool)
    for step in range(3):
        covered[starts[order[repeated]] + step] = True
    total = np.concatenate(([0], np.cumsum(covered)))
    return total[first[1:]] - total[first[:-1]]


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = texts.text_bytes(batch.column("text"))
    starts, ends, hashes, first = texts.word_hashes(data, offsets)
    filled = offsets[:-1] < offsets[1:]

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.zeros(len(filled), np.int64)
        total[filled] = np.add.reduceat(flags, offsets[:-1][filled], dtype=np.int64)
        return total

    chars = per_text(((data & 0xC0) != 0x80) & ~texts._spaces()[data])
    compressor = zstandard.ZstdCompressor(level=3)
    ratio = lambda part: len(part) / len(compressor.compress(part))
    ratios, bad = [], []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        part = data[start:end].tobytes()
        ratios.append(ratio(part) if part else 1.0)
        # A last piece of under half a chunk is too short to judge.
        chunks = [ratio(part[at : at + CHUNK_BYTES]) for at in range(0, len(part) - CHUNK_BYTES // 2 + 1, CHUNK_BYTES)]
        bad.append(sum(not CHUNK_BAND[0] <= x <= CHUNK_BAND[1] for x in chunks) / max(1, len(chunks)))
    measures = {
        "n_words": np.diff(first),
        "word_chars": chars,
        "n_symbols": per_text(_SYMBOLS[data]),
        "n_dup_lines": np.array([_repeated_lines(text or "") for text in batch.column("text").to_pylist()], np.int64),
        "n_repeat_words": _repeated_words(hashes, first),
        "ratio": np.array(ratios, np.float64),
        "bad_chunks": np.array(bad, np.float64),
    }
    return pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, measures.values())], ["row", *measures])


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row of `docs`, as a struct `row`, with the measures of its text and whether to keep it.

    Fails at once: under 50 words, or more than half of the words in three-word
    windows that the text repeats. The rest is kept if the whole text and at least
    half of its chunks compress within their bands. A null text counts as empty and
    fails. Rows that repeat are judged one by one. Texts are read in slices inside each
    task, without a shuffle.
    """
    schema = f"row {docs.schema.simpleString()}, {MEASURES}"
    measured = texts.map_texts(docs, _measure, schema, within=text, row=F.struct(*docs.columns))
    in_band, low = F.lit(False), 0
    measured = measured.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    for below, least, most in BANDS:
        in_band |= (F.col("word_chars") >= low) & (F.col("word_chars") < below) & F.col("ratio").between(least, most)
        low = below
    return measured.withColumn("kept", ~F.col("base_failed") & in_band & (F.col("bad_chunks") <= BAD_CHUNKS))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` that pass, with their own columns."""
    return judge(docs, text).where("kept").select(*(F.col("row")[name].alias(name) for name in docs.columns))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    return judge(texts.documents(spark, folder).select("doc_id", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "ratio", "bad_chunks",
    )
