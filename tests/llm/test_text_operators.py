"""The text operators against brute-force versions, round trips and the tokenizer libraries, on small made-up rows."""

import os
import random
import re

import pytest
from made_up import prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from retailflow.llm import (
    decontaminate,
    line_dedup,
    ngram_join,
    personal_data,
    quality_model,
    quality_rules,
    substring_dedup,
    token_counts,
    warc,
    word_bpe,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def edited(text, places):
    words = text.split(" ")
    for k in places:
        words[k] = f"changed{k}"
    return " ".join(words)


BASE = prose(1)
TEXTS = [
    None, "", " \n\t", "one", "One", "four words in all", BASE, BASE, BASE.upper(), edited(BASE, [5]), edited(BASE, [5, 60]),
    edited(BASE, [20, 40, 60, 80]), edited(BASE, [15, 35, 55, 75, 95]), prose(2), prose(2) + " " + BASE, BASE + "\n" + prose(3, 500),
    prose(3, 3000), "é" * 5000, "x <|endoftext|> y", "<|startoftext|>Don't I'LL", "ΣΑΣ \x1c a\x85b 日本語 ½²", "same same same " * 40,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "kept") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, chunk string")  # a column that clashes with an internal one


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")


def collected(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def shingles(text):
    words = WORD.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs):
    sets = [shingles(t) for t in TEXTS]
    component = list(range(len(sets)))
    linked = lambda a, b: a and b and 100 * len(a & b) >= 75 * len(a | b)
    for _ in sets:
        component = [min(component[j] for j, b in enumerate(sets) if j == i or linked(a, b)) for i, a in enumerate(sets)]
    links = [sum(bool(linked(a, b)) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)]
    got = collected(ngram_join.near_duplicates(docs), "n_shingles", "component_id", "n_links")
    assert got == {k: (len(s), component[k], links[k]) for k, s in enumerate(sets)}


def test_one_copy_stays_of_rows_with_equal_or_no_ids(spark):
    a, b, c, d = (prose(k) for k in range(20, 24))
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (None, edited(c, [5])), (3, d), (3, prose(24)), (4, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(t for _, t in got if t not in (c, edited(c, [5]))) == sorted([a, b, d, prose(24)])
    assert len(got) == 5 and {(1, a), (2, b), (4, d), (3, prose(24))} < set(got)


def test_removed_passages_match_brute_force(docs):
    seen, want = set(), {}
    for k, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        want[k] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert collected(substring_dedup.remove_repeats(docs), "n_words", "n_removed", "kept") == want


def library(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_word_encoding_matches_library(docs):
    tokenizer, want = library("word_bpe_49k.json"), {}
    for k, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want[k] = (b"".join(i.to_bytes(4, "little") for i in ids), tokenizer.decode(ids, skip_special_tokens=False))
    assert {k: (bytes(i), d) for k, (i, d) in collected(word_bpe.encode(docs, word_bpe.tokenizer_path()), "ids", "decoded").items()} == want


@pytest.mark.parametrize("chunk", [100, 50_000])
def test_token_counts_match_library_for_any_chunk(docs, chunk):
    tokenizer = library("byte_bpe_50k.json")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    want = {k: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for k, t in enumerate(TEXTS)}
    assert collected(token_counts.count_tokens(docs, file, chunk), "n_bytes", "n_tokens") == want


def test_quality_rules_count_and_judge(docs):
    got = {r["row"]["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    for k, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert (got[k]["n_words"], got[k]["word_chars"], got[k]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
    assert got[6]["kept"] and got[13]["kept"]
    assert not any(got[k]["kept"] for k in (0, 1, 3, 21))
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_personal_data_spans():
    # Invented addresses and numbers; the card and account numbers are public test values.
    text = "Mail a.b@x.example or c@d, card 4111 1111 1111 1111, IBAN GB82 WEST 1234 5698 7654 32, ip 10.0.0.256 10.0.0.1 call +1 (555) 010-9999."
    found = [(kind, text[a:b]) for kind, a, b, _ in personal_data.find_spans(text)]
    assert found == [
        ("email", "a.b@x.example"), ("card", "4111 1111 1111 1111"), ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-9999"),
    ]
    assert personal_data.find_spans("4111 1111 1111 1112") == []


def test_account_numbers_end_before_the_next_word():
    # Public example account numbers.
    spain, britain = "ES91 2100 0418 4502 0005 1332", "GB82 WEST 1234 5698 7654 32"
    for text in (f"{spain} BIC X", f"{spain} BANK OF X", f"{spain} {britain} BIC", f"{spain.replace(' ', '')} BIC", f"AB12 CDEF {spain}"):
        found = [text[a:b] for kind, a, b, _ in personal_data.find_spans(text) if kind == "iban"]
        assert found == [n for n in (spain, spain.replace(" ", ""), britain) if n in text]


def test_secrets_after_a_key_name_and_long_ones():
    # Invented credentials.
    value = "q7Zt0Lm4Xw9Rb2Kc8Vn1Ys5"
    secrets = lambda text: [text[a:b] for kind, a, b, _ in personal_data.find_spans(text) if kind == "secret"]
    for text in (f"api_key={value}", f"x --password={value} y", f"AWS_SECRET_ACCESS_KEY={value}==", f'token = "{value}"', f"{value} is the token"):
        assert secrets(text) == [value + "==" * ("==" in text)]
    assert secrets(f"token {value * 20}") == [value * 20]
    assert secrets(f"token={value}.{value * 3}.{value * 20}") == [value, value * 3, value * 20]
    assert secrets(f"build={value}") == []


def test_emails_match_the_plain_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    own = random.Random(5)
    for _ in range(3000):
        text = "".join(own.choice("a.@- b") for _ in range(25))
        assert list(personal_data._emails(text)) == [m.span() for m in pattern.finditer(text)]


def test_boilerplate_lines_go_only_on_their_own_site(spark):
    rows = [(k, "shop", f"Menu\nstory {k}\n\n menu") for k in range(20)] + [(k, None, f"Menu\npage {k}") for k in range(20, 23)] + [(30, "shop", None)]
    pages = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = collected(line_dedup.drop_boilerplate(pages, site="source"), "text", "lines_removed")
    assert got[3] == ("story 3\n", 2)
    assert got[21] == ("Menu\npage 21", 0)
    assert got[30] == (None, 0)


def test_leaks_survive_other_numbers_but_not_mixed_ones(spark):
    question = "a farmer sells 12 apples and 7 pears on market day, then buys 12 new baskets for all the fruit that remains"
    texts = [question, question.replace("12", "31"), question.replace("12 new", "8 new"), prose(4) + " " + question.replace("7", "9") + " " + prose(5), prose(6), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    assert {r["doc_id"] for r in decontaminate.find_leaks(docs, items).collect()} == {0, 1, 3}


def test_leaks_survive_other_names_and_longer_numbers(spark):
    apples = "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have now?"
    trees = "the old orchard behind our house has rows of young trees and 900 of them will bear fruit before the next long winter comes to us"
    texts = [
        apples, apples.replace("Tom", "Anna"), apples.lower(), trees.replace("900", "1,200"), trees.replace("900", "2.5"),
        apples.replace("Tom buys", "Anna buys").replace("does Tom", "does Eve"),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, apples), (2, trees)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(0, 1), (1, 1), (2, 1), (3, 2), (4, 2)}


def test_short_questions_are_found_wherever_they_stand(spark):
    questions = {1: "which of these rivers reaches the northern sea", 2: "What is the capital of France?", 3: "add 2 and 3", 4: "Why?", 5: "...", 6: ""}
    before = [" ".join(["filler"] * k) for k in range(8)]
    docs = [(10 * item + k, f"{start} {questions[item]} and more") for item in (1, 2, 3) for k, start in enumerate(before)]
    docs += [(90, "add 2 and 4"), (91, "What is the capital of Spain?"), (92, "and why not"), (93, "..."), (94, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(list(questions.items()), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(10 * item + k, item) for item in (1, 2, 3) for k in range(8)} | {(90, 3), (91, 2), (92, 4)}


def test_classifier_on_held_out_rows(spark):
    junk = lambda k: " ".join(w.upper() + "!!" for w in prose(k, 60).split())
    docs = spark.createDataFrame([(k, junk(k) if k % 4 == 0 else prose(k, 60)) for k in range(300)] + [(999, None)], "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("label"))
    got = collected(quality_model.score(docs, quality_model.train(docs, labels)), "score")
    right = sum((got[k][0] >= quality_model.THRESHOLD) == (k % 4 != 0) for k in range(200, 300))
    assert right >= 95 and 0 <= got[999][0] <= 1


def test_archives_round_trip_and_audit(spark, scratch):
    pages = spark.createDataFrame([(k, f"http://x.example/{k}", f"<p>{k}\r\n\r\n</p>" * (k % 5)) for k in range(200)] + [(7, None, None)], "page_id long, url string, html string")
    records = warc.records(pages)
    warc.write(records, scratch + "/a")
    back = warc.read(spark, scratch + "/a")
    want = {(r["place"], r["record"].removeprefix(warc.VERSION)) for r in records.collect()}
    assert {tuple(r) for r in back.collect()} == want
    assert warc.audit(back, back).isEmpty()
    first, second = sorted(p for p, _ in want)[:2]
    damaged = back.where(F.col("place") != first).withColumn("record", F.when(F.col("place") == second, "damaged").otherwise(F.col("record")))
    found = {(r["archive"] * warc.ARCHIVE_BYTES + r["offset"], r["status"]) for r in warc.audit(back, damaged).collect()}
    assert found == {(first, "missing right"), (second, "changed")}


def test_records_without_a_place_are_spread_over_ranges(spark):
    left = spark.range(20_000).select(F.lit(None).cast("long").alias("place"), F.col("id").cast("string").alias("record"))
    digests = left.select("place", F.sha2(F.col("record").cast("binary"), 256).alias("digest"))
    ranges = warc._parents(warc._spread(digests, 20_000 * warc.ROOM), warc.RANGE_BYTES)
    assert 15 <= ranges.count() <= 25
    found = warc.audit(left, left.where("record != '7'").union(spark.createDataFrame([(None, "new")], left.schema))).collect()
    assert sorted((r["archive"], r["offset"], r["status"]) for r in found) == [(None, None, "missing left"), (None, None, "missing right")]


def test_empty_tables(nothing, spark):
    items = spark.createDataFrame([], "item_id long, text string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        ngram_join.near_duplicates(nothing), substring_dedup.remove_repeats(nothing), line_dedup.drop_boilerplate(nothing, site="source"),
        decontaminate.find_leaks(nothing, items), quality_rules.keep_good(nothing), personal_data.personal_data(nothing),
        word_bpe.encode(nothing, word_bpe.tokenizer_path()), token_counts.count_tokens(nothing, tokenizer),
        quality_model.score(nothing, quality_model.train(nothing, nothing.select("doc_id", F.lit(1).alias("label")))),
    ):
        assert result.count() == 0
