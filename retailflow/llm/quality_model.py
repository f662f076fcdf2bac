"""Score the quality of documents with a factorisation machine.

Its inputs are hashed words and statistics of a text's structure and size. Besides a
weight, each input has a short vector, and each pair of inputs adds the product of
their vectors. The sum over all pairs is half of (sum of vectors) squared minus the sum
of squares, so a score takes time in proportion to the length of the text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import texts

#: Labelled rows to learn from; they are chosen by a hash of their id.
TRAINING_ROWS = 8_000
WORD_BITS = 13
RANK = 6
LEAST_STEPS, BATCH, STEP, DECAY = 375, 128, 0.02, 1e-4
#: A document is predicted to be good from this score.
THRESHOLD = 0.3

#: Limits between the levels of each statistic; each level is an input of its own.
STATISTICS = {
    "words": (1, 10, 30, 50, 100, 300, 1000, 5000),
    "bytes_a_word": (2, 3, 4, 5, 6, 7, 9, 15),
    "words_a_line": (2, 5, 10, 20, 40, 80, 200, 1000),
    "capitals": (0.005, 0.02, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8),
    "symbols": (0.001, 0.005, 0.01, 0.03, 0.06, 0.1, 0.2, 0.4),
    "stops": (0.005, 0.01, 0.02, 0.04, 0.08, 0.12, 0.2, 0.4),
    "digits": (0.001, 0.005, 0.01, 0.03, 0.06, 0.1, 0.2, 0.4),
    "distinct_words": (0.05, 0.1, 0.2, 0.3, 0.45, 0.6, 0.75, 0.9),
}
LEVELS = 9
INPUTS = (1 << WORD_BITS) + LEVELS * len(STATISTICS)

_in = lambda chars: np.isin(np.arange(256), np.frombuffer(chars, np.uint8))
_CLASSES = {
    "capitals": _in(bytes(range(65, 91))), "symbols": _in(b"#*$%&|<>{}[]\\^~=_@+/"),
    "stops": _in(b".,;:!?\"'()-"), "digits": _in(b"0123456789"),
}


def inputs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The inputs of each text that aren't 0: their numbers and values, one text after the other, and where each begins."""
    data, offsets = texts.text_bytes(column)
    _, _, hashes, first = texts.word_hashes(data, offsets, fold=True)
    n, n_words = len(column), np.diff(first)
    text_of = np.repeat(np.arange(n), n_words)
    keys, counts = np.unique((text_of << WORD_BITS) + (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
    of, word = keys >> WORD_BITS, keys & ((1 << WORD_BITS) - 1)
    norm = np.sqrt(np.bincount(of, counts.astype(float) ** 2, n))
    # Words are counted apart from their buckets here, since long texts fill all buckets.
    apart = np.unique(np.stack((text_of.astype(np.uint64), hashes)), axis=1)[0].astype(np.int64) if len(hashes) else text_of
    per_text = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
    size, some_words = np.maximum(1, np.diff(offsets)), np.maximum(1, n_words)
    values = {
        "words": n_words, "bytes_a_word": np.diff(offsets) / some_words, "words_a_line": n_words / (1 + per_text(data == 10)),
        "distinct_words": np.bincount(apart, minlength=n) / some_words,
    } | {name: per_text(flags[data]) / size for name, flags in _CLASSES.items()}
    levels = [(1 << WORD_BITS) + LEVELS * k + np.digitize(values[name], limits) for k, (name, limits) in enumerate(STATISTICS.items())]
    numbers = np.concatenate((word, *levels))
    strengths = np.concatenate((counts / norm[of], np.full(n * len(levels), 0.5)))
    of = np.concatenate((of, *[np.arange(n)] * len(levels)))
    order = np.argsort(of, kind="stable")
    return numbers[order].astype(np.int32), strengths[order].astype(np.float32), np.searchsorted(of[order], np.arange(n + 1))


def logits(model: np.ndarray, numbers: np.ndarray, strengths: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The score of each text before squashing, and its sum of vectors. Column 0 of the model holds the weights."""
    rows = model[numbers] * strengths[:, None]
    sums = np.add.reduceat(rows, begin[:-1])
    squares = np.add.reduceat(rows[:, 1:] ** 2, begin[:-1])
    return sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(1), sums[:, 1:]


def fit(numbers: list[np.ndarray], strengths: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Learn by Adam steps on the logistic loss; the same rows give the same model."""
    random = np.random.default_rng(7)
    model = random.normal(0, 0.05, (INPUTS, 1 + RANK)).astype(np.float32)
    model[:, 0] = 0
    mean, spread, step = np.zeros_like(model), np.zeros_like(model), 0
    while step < LEAST_STEPS:  # whole passes over the rows
        order = random.permutation(len(labels))
        for rows in np.split(order, range(BATCH, len(order), BATCH)):
            own, x = np.concatenate([numbers[r] for r in rows]), np.concatenate([strengths[r] for r in rows])
            sizes = np.array([len(numbers[r]) for r in rows])
            out, sums = logits(model, own, x, np.concatenate(([0], np.cumsum(sizes))))
            error = np.repeat((1 / (1 + np.exp(-out)) - labels[rows]) / len(rows), sizes)
            slope = np.empty((len(own), 1 + RANK), np.float32)
            slope[:, 0] = error * x
            slope[:, 1:] = (error * x)[:, None] * (np.repeat(sums, sizes, 0) - model[own, 1:] * x[:, None])
            total = np.stack([np.bincount(own, slope[:, k], INPUTS) for k in range(1 + RANK)], 1) + DECAY * model
            step += 1
            mean, spread = 0.9 * mean + 0.1 * total, 0.99 * spread + 0.01 * total**2
            model = (model - STEP * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def _describe(batch: pa.RecordBatch) -> pa.RecordBatch:
    numbers, strengths, begin = inputs(batch.column("text"))
    lists = lambda values: pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(values))
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), lists(numbers), lists(strengths)], ["doc_id", "label", "numbers", "strengths"])


def _fit_rows(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("doc_id")
    column = lambda name: [np.array(v) for v in rows.column(name).to_numpy()]
    model = fit(column("numbers"), column("strengths"), rows.column("label").to_numpy().astype(np.float32))
    return pa.table({"model": pa.array([model.tobytes()], pa.binary())})


def train(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit a model on at most `most_rows` rows of `labels` (doc_id, label 0 or 1) and the texts of `docs`.

    The bound is what lets one task learn from all of them. Null labels, and labels
    without a document, are left out. Without any row the model scores all texts 0.5.
    """
    sample = labels.where("label is not null").groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    schema = "doc_id long, label int, numbers array<int>, strengths array<float>"
    rows = texts.map_texts(rows, _describe, schema, doc_id=F.col("doc_id").cast("long"), label=F.col("label"), text=F.col("text"))
    fitted = rows.withColumn("group", F.lit(0)).groupBy("group").applyInArrow(_fit_rows, "model binary").first()
    return np.frombuffer(fitted["model"], np.float32).reshape(INPUTS, 1 + RANK) if fitted else np.zeros((INPUTS, 1 + RANK), np.float32)


def _score(model: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    out, _ = logits(model, *inputs(batch.column("text")))
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-out.astype(float))))], ["doc_id", "score"])


def score(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """(doc_id, score from 0 to 1) for each row of `docs` (doc_id, text). Null and empty texts are scored by their size."""
    return texts.map_texts(docs, partial(_score, model), "doc_id long, score double", doc_id=docs["doc_id"].cast("long"), text=docs["text"])


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, from whose labels nothing is learnt."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learnt from labelled ones."""
    docs = texts.documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
