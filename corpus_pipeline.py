"""Turn raw documents into token ids for training, in five stages.

Each stage gets the documents that the one before kept, as a table written to the
shared checkpoint folder, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import decontaminate, line_dedup, ngram_join, quality_rules, word_bpe
from retailflow.session import work_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or compress unlike prose."""
    return quality_rules.keep_good(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that a large share of a source's documents have; all documents stay."""
    cut = line_dedup.drop_boilerplate(docs, site="source", count=None)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies.

    Rows without an id, or with one that other rows have too, are told apart by their
    content. They are kept only if their group has no document with an id of its own.
    """
    unclear = docs.groupBy(F.col("doc_id").alias("unclear")).count().where("count > 1 or unclear is null").select("unclear", F.lit(True).alias("shared"))
    if unclear.isEmpty():
        copies = ngram_join.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
        return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # one value, so its columns can have any names
    content = F.xxhash64("row.doc_id", "row.text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)  # above usual ids
    rows = rows.join(unclear, F.col("row.doc_id").eqNullSafe(F.col("unclear")), "left")
    rows = rows.select(F.when(F.col("shared"), content).otherwise(F.col("row.doc_id")).alias("key"), "shared", "row")
    copies = ngram_join.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text")).where("doc_id != component_id")
    kept = rows.join(copies.select(F.col("doc_id").alias("key")).distinct().checkpoint(), "key", "left_anti")
    repeated = kept.where("shared").groupBy("key").agg(F.min("row").alias("row"))
    return kept.where("shared is null").select("row.*").union(repeated.select("row.*"))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    leaks = decontaminate.find_leaks(docs, decontaminate.benchmark(spark, sf_dir)).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each remaining document, as little-endian unsigned 32-bit integers."""
    encoded = word_bpe.encode(docs, word_bpe.tokenizer_path())
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_boilerplate_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
