"""Growth, hot items and odd rows: what small, even tables don't show. All rows are made up."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from made_up import prose
from pyspark.sql import functions as F

import corpus_pipeline
from retailflow.llm import decontaminate, exchange, line_dedup, ngram_join, personal_data, quality_model, quality_rules, substring_dedup, texts, token_counts, warc, word_bpe

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def chunk(texts):
    ids = list(range(len(texts)))
    return pa.table({"chunk": pa.array([3] * len(texts), pa.int64()), "doc_id": pa.array(ids, pa.int64()), "text": texts})


@pytest.mark.parametrize("requests", [ngram_join._requests, substring_dedup._probe])
def test_requests_follow_the_text_and_not_the_buckets(requests):
    small, large = chunk([prose(k, 60) for k in range(5)]), chunk([prose(k, 60) for k in range(10)])
    few, many = requests(50_000)(small).num_rows, requests(50_000)(large).num_rows
    assert 0 < few <= 300 and many <= 2.5 * few


@pytest.mark.parametrize("requests", [ngram_join._requests, substring_dedup._probe])
def test_a_shared_passage_is_one_entry_of_a_chunk(requests):
    passage = prose(1, 60)
    once, often = (sum(len(r) for r in requests(7)(chunk([passage] * n)).column("hashes").to_pylist()) for n in (1, 500))
    assert once == often > 0


def test_pages_of_shared_paragraphs_are_compared_by_blocks(spark):
    paragraphs = [prose(k, 40) for k in range(60)]
    text = lambda k: " ".join([paragraphs[k % 60], paragraphs[(k * 7 + k // 60) % 60], prose(1000 + k, 60)])
    got = ngram_join.near_duplicates(spark.createDataFrame([(k, text(k)) for k in range(600)], "doc_id long, text string"))
    assert got.where("n_links > 0 or component_id != doc_id").isEmpty()
    columns = spark.createDataFrame([(k, 100, c, 0, 9) for k in range(2000) for c in (1, 2 + k % 3)], "set_key long, size long, column long, place int, holders int")
    blocks = ngram_join._blocks(columns)
    assert blocks.count() == 2000 and blocks.groupBy("block").count().agg(F.max("count")).first()[0] < 2 * ngram_join.BLOCK_DOCS
    assert ngram_join._products(columns, blocks).count() <= 8 * 9 / 2


class CountingEncoder:
    """Stands in for a tokenizer: every word is one token, and encoded characters are counted."""

    def __init__(self):
        self.encoded = 0

    def count(self, text):
        return len(self.starts(text, 0))

    def starts(self, text, at):
        self.encoded += len(text)
        return [at + m.start() for m in re.finditer(r"\S+|\s+", text)]


@pytest.mark.parametrize("text", ["x", "word, and-more", "a b"])
def test_token_counting_is_linear_without_blanks(text):
    costs = []
    for size in (400_000, 800_000):
        encoder, whole = CountingEncoder(), text * (size // len(text))
        assert token_counts.count_spliced(encoder, whole, 5_000) == len(re.findall(r"\S+|\s+", whole))
        costs.append(encoder.encoded / size)
    assert costs[1] < 1.3 * costs[0] and costs[1] < 8


def test_encoder_memory_is_bounded(monkeypatch):
    monkeypatch.setattr(word_bpe, "KEPT_BYTES", 100_000)
    monkeypatch.setattr(word_bpe, "KEPT_STEPS", 2_000)
    encoder = word_bpe.WordBpe(open(word_bpe.tokenizer_path(), encoding="utf-8").read())
    for k in range(60):
        text = prose(k, 300)
        assert encoder.encode([text]) == encoder.encode([text])
        assert encoder.known_bytes < 200_000 and len(encoder.known) + len(encoder.older) < 3_000
        assert len(encoder.states) + len(encoder.fitting) + len(encoder.made) < 2_500


def test_a_page_that_holds_a_record_header_survives(spark, scratch):
    inner = "<p>a</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"
    pages = spark.createDataFrame([(1, "u", inner), (2, "v", "é\r\n\r\n"), (3, None, None)], "page_id long, url string, html string")
    records = warc.records(pages)
    warc.write(records, scratch + "/a")
    want = {(r.place, r.record.removeprefix(warc.VERSION)) for r in records.collect()}
    assert {tuple(r) for r in warc.read(spark, scratch + "/a").collect()} == want
    record = lambda length, body: f"WARC/1.1\r\nContent-Length: {length}\r\n\r\n{body}\r\n\r\n".encode()
    damaged = record(900, "one") + record(3, "two") + record("x", "three")
    assert [content.split(b"\r\n\r\n")[1] for _, content in warc.split_records(damaged)] == [b"one", b"two", b"three"]
    warc.write(records.where("false"), scratch + "/b")
    assert warc.audit(warc.read(spark, scratch + "/b"), warc.read(spark, scratch + "/b")).isEmpty()


def test_rows_of_numbers_are_no_leaks(spark):
    items = [(1, "Continue the row: 1 2 3 5 8 13 21 34 55 89 144 233 377 610"), (2, "add 2 and 3")]
    docs = [(1, "Monthly rainfall by station was 31 12 44 18 27 9 61 33 20 15 48 52 7 11 29 mm"), (2, "1 2 3 5 8 13 21 34 55 89 144 233 377 610"), (3, "now add 2 and 4")]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 1), (3, 2)}


def test_boilerplate_matches_a_plain_count(spark):
    lines = ["Menu", " Menu", "Imprint", "", "news", "more news", "rare"]
    rows = [(k, ["a", "b", None][k % 3], "\n".join(lines[j] for j in range(7) if (k * 31 + j * 17) % (j + 2) == 0) if k % 11 else None, k) for k in range(240)]
    pages = spark.createDataFrame(rows, "doc_id long, site string, text string, lines_removed long")
    with pytest.raises(ValueError):
        line_dedup.drop_boilerplate(pages)
    pages_of, holders = Counter(r[1] for r in rows), Counter()
    for _, site, text, _ in rows:
        holders.update({(site, line.strip(" ")) for line in (text or "").split("\n")} if text is not None else [])
    common = {key for key, n in holders.items() if key[1] and n >= line_dedup.LEAST_PAGES and n > 0.3 * pages_of[key[0]]}
    want = {}
    for k, site, text, own in rows:
        kept = None if text is None else [line for line in text.split("\n") if (site, line.strip(" ")) not in common]
        want[k] = (site, text if text is None else "\n".join(kept), own, 0 if text is None else len(text.split("\n")) - len(kept))
    got = line_dedup.drop_boilerplate(pages, ratio=0.3, count="cut").collect()
    assert common and {r.doc_id: tuple(r)[1:] for r in got} == want


def test_quality_counts_match_plain_ones(spark):
    texts = ["a | b\n\nx #1 $\nx #1 $\n \nx #1 $", "<p>\n<p>\n\n", None, "é& % *", prose(1, 400) + "\nend\nend", prose(2, 49), "ab " * 3000]
    got = {r.row.doc_id: r for r in quality_rules.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for k, text in enumerate(texts):
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (got[k].n_symbols, got[k].n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
    assert [k for k in got if got[k].kept] == [4]


def test_quality_measures_take_little_memory(monkeypatch):
    released = []
    pool = pa.default_memory_pool()
    monkeypatch.setattr(texts.pa, "default_memory_pool", lambda: type("Pool", (), {"release_unused": lambda self: released.append(pool.release_unused())})())
    page = prose(1, 400)
    pages = pa.array([{"doc_id": k, "text": page} for k in range(3 * texts.SLICE_BYTES // len(page))])
    tracemalloc.start()
    slices = [part.num_rows for part in texts.in_slices([pa.RecordBatch.from_arrays([pages], ["row"])], quality_rules._measure, "text")]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(slices) == len(pages) and len(released) == len(slices) > 1
    assert peak < 20 * texts.SLICE_BYTES


def test_numbers_match_their_plain_patterns():
    text = " ".join(["10.0.0.1.2", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111-1111 1111.1111", "4111 1111 1111 1112", "+49 (30) 1234-567", "+1 2", "+123456789012345678", "5500 0000 0000 0004 12"])
    digits = lambda s: re.sub(r"\D", "", s)
    luhn = lambda d: sum(int(x) if k % 2 == 0 else sum(divmod(2 * int(x), 10)) for k, x in enumerate(reversed(d))) % 10 == 0
    want = {("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))}
    want |= {("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))}
    want |= {("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15}
    assert want and {s[:3] for s in personal_data.find_spans(text) if s[0] in ("ip", "card", "phone")} == want


def test_classifier_equals_the_sum_over_all_pairs():
    model = np.random.default_rng(1).normal(size=(quality_model.INPUTS, 1 + quality_model.RANK)).astype(np.float32)
    numbers, strengths, begin = quality_model.inputs(pa.array([prose(1, 30), "", None]))
    got, _ = quality_model.logits(model, numbers, strengths, begin)
    for k in range(3):
        own = [(model[n], x) for n, x in zip(numbers[begin[k] : begin[k + 1]], strengths[begin[k] : begin[k + 1]])]
        plain = sum(m[0] * x for m, x in own) + sum(a[1:] @ b[1:] * x * y for i, (a, x) in enumerate(own) for b, y in own[:i])
        assert abs(got[k] - plain) < 1e-2 * max(1, abs(plain))


def test_reports_over_a_folder(spark, scratch):
    rows = [(k, prose(k, 600), "en", "a", 0) for k in range(12)] + [(12, None, None, None, None), (13, "", "en", "a", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    counts = {r.doc_id: r for r in token_counts.document_token_counts(spark, scratch).collect()}
    assert len(counts) == 14 and all(r.over_limit == (r.n_tokens > 512) for r in counts.values()) and counts[0].over_limit and not counts[12].over_limit
    scores = quality_model.document_quality_scores(spark, scratch).collect()
    assert len(scores) == 14 and all(r.predicted == (r.score >= quality_model.THRESHOLD) and 0 <= r.score <= 1 for r in scores)
    assert {r.n_words for r in substring_dedup.document_substring_dedup(spark, scratch).collect()} == {0, 600}
    encoded = {r.doc_id: r for r in word_bpe.document_encodings(spark, scratch).collect()}
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # SHA-256 of no bytes
    assert (encoded[12].n_tokens, encoded[12].ids_sha256, encoded[12].decoded_sha256) == (0, empty, empty)


def test_the_whole_pipeline_with_odd_rows(spark, scratch):
    question = "a farmer sells 12 apples and 7 pears on market day, then buys 12 new baskets for all the fruit that remains"
    text = {k: prose(k, 200) for k in range(30)}
    rows = [(k, f"Menu\n{t}", "site") for k, t in text.items()]
    rows += [(40, "Menu\n" + text[3], "site"), (41, text[4] + " end", None), (42, prose(42, 200) + " " + question, "other"), (43, "spam " * 300, "other")]
    rows += [(44, None, None), (45, "", "site"), (46, "short", "site"), (None, prose(50, 200), None), (None, prose(50, 200), None), (5, f"Menu\n{text[5]}", "site")]
    schema = "doc_id long, text string, source string, lang string, n_chars long, chunk string, shared string, lines_removed int, unclear long, row int, site int"
    docs = spark.createDataFrame([(*r, "en", len(r[1] or ""), "x", "y", 1, 2, 3, 4) for r in rows], schema)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in got if r.doc_id is not None) == list(range(30)) and len(got) == 31
    stage = docs
    for _, work in corpus_pipeline.STAGES[:-1]:
        stage = work(spark, stage, scratch)
        assert stage.columns == docs.columns
    assert stage.where("text like 'Menu%'").isEmpty() and stage.where("lines_removed != 1").isEmpty()


def test_the_pipeline_on_no_rows(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, source string, lang string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
