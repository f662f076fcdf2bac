"""Count the tokens of texts of any length with a byte-level BPE tokenizer.

A huge text is encoded in overlapping chunks with offsets. Two neighbouring chunks
are spliced at a boundary that both share and that no context can move. If the
overlap holds none, it is widened.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from functools import cache, partial
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from retailflow.llm import texts

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200
TOKEN_LIMIT = 512

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: A character before which the pattern above splits whatever else surrounds it: a blank after a word, or a change
#: between letters, digits and signs. An apostrophe may take the letters after it along.
BREAK = regex.compile(r"(?<=\S)\s|(?<=\p{L})[^\s\p{L}]|(?<=\p{N})[^\s\p{N}]|(?<=[^\s\p{L}\p{N}'])[\p{L}\p{N}]")


class Tokens:
    """Encoder for the vocabulary of a tokenizer definition, in which ids follow the order of merges."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        to_bytes = {b: b for b in printable} | {256 + k: b for k, b in enumerate(rest)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {t.translate(to_bytes).encode("latin-1"): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.fast = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.slow = Tokenizer.from_str(definition)

    def count(self, text: str) -> int:
        try:
            return len(self.fast.encode(text, allowed_special="all"))
        except ValueError:  # its pattern matcher gives up on very long runs of blanks
            return len(self.slow.encode(text, add_special_tokens=False))

    def starts(self, text: str, at: int) -> list[int]:
        """Where in the whole text each token of a chunk that begins at `at` starts."""
        try:
            offsets = self.fast.decode_with_offsets(self.fast.encode(text, allowed_special="all"))[1]
        except ValueError:
            offsets = [start for start, _ in self.slow.encode(text, add_special_tokens=False).offsets]
        return [at + start for start in offsets]


_tokens = cache(Tokens)


def _common_boundary(text: str, left: list[int], right: list[int], begin: int, end: int) -> int | None:
    """The last token start that both chunks have in (begin, end) and that no context can move.

    The tokenizer's pattern always splits there, and merges stay within pieces. So tokens
    to the left are the same for any text to the right, and the reverse.
    """
    others = set(right[: bisect_left(right, end)])
    for k in range(bisect_left(left, end) - 1, bisect_left(left, begin + 1) - 1, -1):
        p = left[k]
        if p in others and BREAK.match(text, p):
            return p
    return None


def count_spliced(encoder: Tokens, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of the whole text, from chunks of about `chunk` characters.

    An overlap without a possible boundary is widened before anything is encoded. If
    there is none since the last splice, the next chunk starts there and is twice as
    long, so even one endless word is encoded about twice.
    """
    if len(text) <= chunk:
        return encoder.count(text)
    count, taken = 0, 0  # tokens that start before `taken` are counted
    begin, end = 0, min(len(text), chunk)
    left = encoder.starts(text[:end], 0)
    while end < len(text):
        next_end, width, splice = min(len(text), end + max(chunk, end - taken)), overlap, None
        while splice is None:
            while end - width > taken and not BREAK.search(text, end - width + 1, end):
                width *= 4
            next_begin = max(taken, end - width)
            right = encoder.starts(text[next_begin:next_end], next_begin)
            splice = taken if next_begin == taken else _common_boundary(text, left, right, next_begin, end)
            width *= 4
        count += bisect_left(left, splice) - bisect_left(left, taken)
        left, taken, end = right, splice, next_end
    return count + len(left) - bisect_left(left, taken)


def _count(definition: str, chunk: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    encoder = _tokens(definition)
    counts = [count_spliced(encoder, text or "", chunk) for text in batch.column("text").to_pylist()]
    sizes = texts.text_bytes(batch.column("text"))[1]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(sizes[1:] - sizes[:-1]), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
    )


def count_tokens(docs: DataFrame, tokenizer_file: str, chunk: int = CHUNK_CHARS) -> DataFrame:
    """One row per row of `docs` (doc_id, text) with its UTF-8 bytes and its tokens.

    Special strings inside a text are special tokens, as the tokenizer does by default;
    none are added. A null text counts as empty: no tokens. Other columns are ignored.
    """
    work = partial(_count, Path(tokenizer_file).read_text(encoding="utf-8"), chunk)
    return texts.map_texts(docs, work, "doc_id long, n_bytes long, n_tokens long", doc_id=docs["doc_id"].cast("long"), text=docs["text"])


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(texts.documents(spark, folder), file).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
