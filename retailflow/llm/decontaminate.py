"""Find documents that hold benchmark questions, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders. A capital
at the start of a sentence doesn't tell a name from another word, so texts are compared
in two readings, one for either case.
Windows of template words are joined by hash. A hit counts only if the values in the
placeholders correspond: one value of the question always became the same value of
the document. Where most words of a window are placeholders its wording says little, so
there the values must be equal. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import texts
from retailflow.session import stored

#: Words in the windows that are compared; a shorter question is one window.
WINDOW = 8
#: A question is found if this share of its windows matches in line, or this many.
LEAST_SHARE, ENOUGH_WINDOWS = 0.5, 12

UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "feet", "miles", "mile", "meters", "metres", "mg", "g", "kg", "grams",
    "pounds", "ounces", "tons", "ml", "l", "liters", "litres", "seconds", "minutes", "hours", "days", "weeks",
    "months", "years", "percent", "degrees", "dollars", "cents", "euros", "usd", "eur", "mph", "kmh", "watts", "volts",
)


def _plain_words(text: Column) -> Column:
    """Lower-case words with single blanks between and after them; `_` stands for the separators within a number.

    Words with a capital start with `=` within a sentence, where they are names, and
    with `^` anywhere else, where they may be names.
    """
    capitals = F.regexp_replace(F.translate(text, "=^_", "   "), r"(?=\p{Lu}\p{Ll})(?<![\p{L}\p{N}])", "^")
    names = F.regexp_replace(capitals, r"\^(?<=[\p{Ll},;] \^)", "=")
    numbers = F.regexp_replace(names, r"[.,'’\u00A0\u2009\u202F](?<=[0-9].)(?=[0-9])", "_")
    return F.concat(F.trim(F.regexp_replace(F.lower(numbers), r"[^\p{L}\p{N}=^_]+", " ")), F.lit(" "))


def _template(words: Column) -> Column:
    """The same words with placeholders, which are in capitals, for names, numbers and the units after them."""
    names = F.regexp_replace(words, r"=[^ ]+", "NAME")
    units = F.regexp_replace(names, rf"(?<![^ ])([0-9][^ ]*+) \^?(?:{'|'.join(UNITS)}) ", "NUMBER UNIT ")
    return F.regexp_replace(units, r"(?<![^ ])[0-9][^ ]*+", "NUMBER")


def _readings(template: Column) -> tuple[Column, Column]:
    """The template with words that may be names read as words, and as names."""
    return F.translate(template, "^", ""), F.regexp_replace(template, r"\^[^ ]+", "NAME")


def _windows(rows: DataFrame, key: str, lengths: Column) -> DataFrame:
    """Windows of the given lengths of each text in both readings: key, reading, position, hash of the template, and values.

    `values` has the word behind each placeholder, and null for all other words.
    """
    as_words, as_names = _readings(F.col("template"))
    words = rows.select(key, _plain_words(F.col("text")).alias("plain")).where("plain != ' '").select(key, "plain", _template(F.col("plain")).alias("template"))
    words = words.select(
        key, F.split(F.rtrim(F.translate("plain", "=^", "")), " ").alias("plain"), F.posexplode(F.array(as_words, as_names)).alias("reading", "template")
    ).withColumn("template", F.split(F.rtrim("template"), " "))
    words = words.withColumn("length", F.explode(lengths)).where(F.size("template") >= F.col("length"))
    values = F.zip_with("template", "plain", lambda kind, word: F.when(kind.isin("NAME", "NUMBER", "UNIT"), word))
    words = words.withColumn("values", values)
    at = F.posexplode(F.transform(F.sequence(F.lit(1), F.size("template") - F.col("length") + 1), lambda i: F.struct(
        F.xxhash64("reading", F.slice("template", i, F.col("length"))).alias("hash"), F.slice("values", i, F.col("length")).alias("values")
    )))
    return words.select(key, "reading", at.alias("position", "window")).select(key, "reading", "position", "window.hash", "window.values")


def _block_hashes(blocks: DataFrame) -> DataFrame:
    """The rows of `blocks` with the column `block`, a piece of a template, replaced by the hash of each of its readings."""
    readings = F.when(F.col("block").contains("^"), F.array(*_readings(F.col("block")))).otherwise(F.array("block"))
    return blocks.withColumn("block", F.explode(readings)).withColumn("hash", F.xxhash64("block")).drop("block")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document (doc_id, text) and a question (item_id, text) that it holds: doc_id, item_id, windows.

    Documents are cut into blocks of half a window, each looked up among all pieces of
    that length of the benchmark; only documents with a hit are compared in detail. Every
    window holds a whole block wherever it stands, so none is overlooked. A question
    under eight words is one window and is found where all of it matches. Null
    texts and those without words never match. Repeated rows of either table give one pair.
    """
    docs = docs.select(F.col("doc_id").alias("doc_id"), F.col("text").alias("text")).where("text is not null")
    items = benchmark.select("item_id", "text").where("text is not null").distinct()

    template = _template(_plain_words(F.col("text")))
    pieces = items.select(F.split(F.rtrim(template), " ").alias("words")).withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    lengths = sorted({WINDOW} | {row["length"] for row in pieces.select("length").distinct().collect()})
    half = F.ceil(F.col("length") / 2).cast("int")
    piece = lambda i: F.concat(F.array_join(F.slice("words", i, half), " "), F.lit(" "))
    known = _block_hashes(pieces.select(F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - half + 1), piece)).alias("block"))).distinct()
    blocks = F.concat(*(F.regexp_extract_all(template, F.lit(rf"\G(?:[^ ]++ ){{{size}}}"), 0) for size in sorted({(n + 1) // 2 for n in lengths})))
    candidates = (
        _block_hashes(docs.select("doc_id", F.explode(blocks).alias("block")))
        .join(stored(known, "benchmark-blocks"), "hash", "left_semi")
        .select("doc_id").distinct()
    )
    # Written too, or Spark would make templates of all documents again before it drops most of them.
    docs = stored(docs.join(stored(candidates, "leak-candidates"), "doc_id", "left_semi"), "candidate-texts")

    questions = _windows(items, "item_id", F.array(F.least(F.size("template"), F.lit(WINDOW)))).drop("reading").select(
        "item_id", F.col("position").alias("item_position"), "hash", F.col("values").alias("item_values")
    )
    sizes = questions.groupBy("item_id").agg(F.countDistinct("item_position").alias("item_windows"))
    matches = _windows(docs, "doc_id", F.array(*map(F.lit, lengths))).join(stored(questions, "benchmark-windows"), "hash")
    telling = 2 * F.size(F.filter("item_values", lambda v: v.isNotNull())) <= F.size("item_values")
    in_line = matches.where(telling | (F.col("item_values") == F.col("values"))).groupBy("doc_id", "item_id", "reading", (F.col("position") - F.col("item_position")).alias("shift")).agg(
        F.countDistinct("item_position").alias("windows"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_values", "values")))).alias("slots"),
    )
    consistent = F.size("slots") == F.size(F.array_distinct(F.col("slots.item_values")))
    enough = F.least(F.lit(ENOUGH_WINDOWS), F.ceil(LEAST_SHARE * F.col("item_windows")))
    return (
        in_line.where(consistent).join(sizes, "item_id").where(F.col("windows") >= enough)
        .groupBy("doc_id", "item_id").agg(F.max("windows").alias("windows"))
    )


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, with the questions found in each."""
    leaks = find_leaks(texts.documents(spark, folder), benchmark(spark, folder))
    return leaks.groupBy("doc_id").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"), F.max("windows").alias("windows"))
